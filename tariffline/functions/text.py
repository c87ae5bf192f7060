"""Text classification expressions: competitors, keyword types and code rewrites."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffline import rules


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def upper_or_empty(col: Column | str) -> Column:
    """Upper-cased text with null as ``''``; no trimming."""
    return F.upper(F.coalesce(_col(col), F.lit("")))


def contains_any(text: Column, needles: Iterable[str]) -> Column:
    """True when any needle is a plain substring of ``text``."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond


def competitor(exporter: Column | str,
               rule_list: Sequence[tuple[str, Sequence[str]]] = rules.COMPETITOR_RULES,
               other: str = rules.OTHER_COMPETITOR) -> Column:
    """The first competitor label, in rule order, whose alias is inside the exporter name."""
    name = upper_or_empty(exporter)
    expr = None
    for label, aliases in rule_list:
        cond = contains_any(name, aliases)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def keyword_type(description: Column | str,
                 keywords: Sequence[tuple[str, str]] = rules.KEYWORD_TYPES) -> Column:
    """The compressor type named by keyword, first by priority, else ``''``."""
    text = upper_or_empty(description)
    expr = None
    for keyword, label in keywords:
        cond = text.contains(keyword)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(""))


def is_car_maker(exporter: Column | str, makers: Iterable[str] = rules.CAR_MAKERS) -> Column:
    """True when the exporter contains a car maker's name, ignoring case; null is false."""
    return F.coalesce(contains_any(F.upper(_col(exporter)), [m.upper() for m in makers]),
                      F.lit(False))


def rewrite_codes(text: Column, pairs: Sequence[tuple[str, str]] = rules.BOCK_CODE_REWRITES) -> Column:
    """Apply substring replacements in order, each replacing every occurrence."""
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def join_spaces(text: Column) -> Column:
    """Replace every space character (U+0020) with ``_``."""
    return F.translate(text, " ", "_")


def trim_white(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
