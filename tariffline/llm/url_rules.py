"""Allow and block rules for URLs, carried over to their aliases.

Pages name aliases of themselves by canonical links and by redirects. All URLs that such links
connect are one page; a decision on one of them holds for the others, and allow wins over block.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline.llm.components import connected_components

#: (verdict, host, path): the host and its subdomains, where the URL's path begins with the rule's.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""")
_REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)""")


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]] = RULES) -> Column:
    """(rule, verdict) of the longest rule that fits, by host and then by path; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, h, p in ordered]
    return F.coalesce(*fits)


def page_links(pages: DataFrame) -> DataFrame:
    """(url, target): the canonical link and the redirect that each page's html holds, if they are whole URLs."""
    targets = F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1))
    return (pages.where(F.lower("html").rlike("canonical|refresh")).select("url", F.explode(targets).alias("target"))
            .where(F.col("target").contains("://")))


def judge_urls(pages: DataFrame, links: DataFrame, rules: Iterable[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` with host, path, rule and verdict of each ``url``.

    ``links`` (url, target) holds redirects and canonical links. A URL that a rule fits has that
    rule's verdict. Any other has ``allow`` if a rule allows one of its aliases, else ``block`` if
    one blocks an alias, else ``allow``. URLs that differ only in scheme, query or fragment are the
    same. Null URLs and those without ``://`` have an empty host and path, no rule, no aliases and
    ``allow``. Repeated rows and other columns are kept; earlier columns of the four names are replaced.
    """
    rules = tuple(rules)
    node = lambda url: F.when(url.contains("://"), F.concat(host_of(url), path_of(url)))
    judged = (pages.drop("host", "path", "rule", "verdict")
              .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
              .withColumn("_found", longest_rule(F.col("host"), F.col("path"), rules)))
    groups = connected_components(links.select(node(F.col("url")).alias("a"), node(F.col("target")).alias("b")))
    # A component's members are judged by their own rules; a null stands for no decision.
    host = F.regexp_extract("node", "(?s)^([^/]*)", 1)
    own = longest_rule(host, F.expr("substring(node, length(regexp_extract(node, '(?s)^([^/]*)', 1)) + 1)"), rules)
    decided = (groups.withColumn("own", own["verdict"]).groupBy("component").agg(F.min("own").alias("shared"))
               .where("shared is not null"))  # 'allow' sorts before 'block'
    aliases = groups.join(decided, "component").select(F.col("node").alias("_node"), F.col("shared").alias("_shared"))
    # Pages with a rule of their own need no alias, which also keeps their keys out of the join.
    key = F.when(F.col("_found").isNull(), node(F.col("url")))
    return (judged.withColumn("_node", key).join(aliases, "_node", "left")
            .withColumn("rule", F.col("_found.rule"))
            .withColumn("verdict", F.coalesce("_found.verdict", "_shared", F.lit("allow")))
            .drop("_found", "_node", "_shared"))
