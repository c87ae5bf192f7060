"""Model recognition in free-text descriptions.

Each company's catalog patterns are gathered into one small array that is
broadcast to the shipments, so every shipment row is matched in place by
array expressions: no row key, no explode and regroup, one output row per
input row, and a hot company costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffline import rules
from tariffline.sources.catalog import read_model_catalog


def index_catalog(catalog: DataFrame) -> DataFrame:
    """Each company's patterns ranked the way the matcher tries them.

    Longest model family first, ties by sheet order.
    """
    cat = read_model_catalog(catalog)
    w = Window.partitionBy("company").orderBy(F.length("model_family").desc(), F.col("catalog_order").asc())
    return cat.select("company", F.row_number().over(w).cast("int").alias("rank"), "catalog_order",
                      "model_family", "model_details")


def _pattern(cat: DataFrame) -> Column:
    return F.struct(
        (-F.length("model_family")).alias("neg_len"),
        F.col("catalog_order").alias("order"),
        F.col("model_family").alias("family"),
        F.col("model_details").alias("details"),
        F.col("compressor_type").alias("ctype"),
        F.col("compressor_family").alias("cfamily"),
    )


def company_patterns(catalog: DataFrame, order: str = "length") -> DataFrame:
    """One row per company with its patterns sorted for matching.

    ``order='length'`` sorts by family length descending then sheet order (the
    first hit wins); ``order='sheet'`` keeps sheet order (the last hit wins).
    """
    cat = read_model_catalog(catalog).where(F.col("company").isNotNull())
    pats = F.array_sort(F.collect_list(_pattern(cat)))
    if order == "sheet":
        pats = F.array_sort(pats, lambda a, b: a["order"] - b["order"])
    elif order != "length":
        raise ValueError("order must be 'length' or 'sheet'")
    return cat.groupBy(F.col("company").alias("Competitor")).agg(pats.alias("_patterns"))


def _hit(text: Column, p: Column) -> Column:
    at_family = F.instr(text, p["family"])
    plain = (p["details"] == "") & (at_family > 0)
    with_details = (p["details"] != "") & (at_family > 0) & (F.instr(text, p["details"]) > at_family)
    return plain | with_details


def _label(p: Column) -> Column:
    return F.when(p["details"] == "", p["family"]).otherwise(F.concat(p["family"], F.lit("..."), p["details"]))


def _result(hit: Column, has_company: Column) -> list[Column]:
    model = (F.when(~has_company, F.lit(rules.UNKNOWN_COMPANY))
             .when(hit.isNull(), F.lit(rules.UNKNOWN_MODEL)).otherwise(_label(hit)))
    ctype = F.when(hit.isNull(), F.lit("")).otherwise(hit["ctype"])
    cfamily = F.when(hit.isNull(), F.lit(rules.UNKNOWN_FAMILY)).otherwise(hit["cfamily"])
    return [model, ctype, cfamily]


def match_models(df: DataFrame, catalog: DataFrame, text_col: str = "Detailed_Description",
                 out: Sequence[str] = ("models", "match_type", "comp_family")) -> DataFrame:
    """Recognise the model: the company's longest matching family wins.

    With empty details the family must be a substring of the text; otherwise
    the first occurrence of the details must start after the first occurrence
    of the family starts. Matching is case-sensitive. Companies the catalog
    lacks get ``Unknown_Company``; no hit gives ``Unknown_Model``.
    """
    pats = F.broadcast(company_patterns(catalog, "length"))  # one row a company
    text = F.coalesce(F.col(text_col), F.lit(""))
    joined = df.join(pats, "Competitor", "left")
    hits = joined.withColumns({"_hit": F.get(F.filter("_patterns", lambda p: _hit(text, p)), 0),
                               "_known": F.col("_patterns").isNotNull()}).drop("_patterns")
    cols = _result(F.col("_hit"), F.col("_known"))
    return hits.withColumns(dict(zip(out, cols))).drop("_hit", "_known")


def _words_naming_a_family(catalog: DataFrame, words: DataFrame) -> Column:
    """The dictionary words that contain a model family, as one array.

    No other word can change a match, so these few are all that the matcher must skip.
    """
    families = catalog.agg(F.collect_set("model_family")).scalar()
    return (words.select("word", families.alias("families"))
            .where(F.exists("families", lambda f: F.contains(F.col("word"), f)))
            .agg(F.collect_set("word")).scalar())


# Runs of white space as Unicode defines it (space separators, line and paragraph
# separators, the ASCII controls treated as space), the same set Python's str.split uses.
WHITE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Zs}\x{2028}\x{2029}]+"


def tokens_of(text: Column) -> Column:
    """Split on runs of white space, dropping empty tokens."""
    return F.filter(F.split(text, WHITE_SPACE), lambda t: t != "")


def match_models_by_token(df: DataFrame, catalog: DataFrame, words: DataFrame | None = None,
                          extra_words: Sequence[str] = rules.DOMAIN_WORDS,
                          text_col: str = "Detailed_Description", whole_text_company: str = rules.BITZER,
                          out: Sequence[str] = ("models", "match_type", "comp_family")) -> DataFrame:
    """The token matcher: try each token that is not a dictionary word against the company's patterns.

    Family and details must lie in the same token; the whole text is one token
    for ``whole_text_company``. Every hit overwrites the result, so the last
    matching token, then the last matching catalog row, wins. ``Other`` gives
    ``Unknown_Company``; a company without catalog rows gives ``Unknown_Model``.
    """
    pats = company_patterns(catalog, "sheet")
    hidden = F.lit(None).cast("array<string>") if words is None else _words_naming_a_family(catalog, words)
    pats = pats.withColumn("_hidden", hidden)
    text = F.coalesce(F.col(text_col), F.lit(""))
    toks = F.when(F.col("Competitor") == whole_text_company, F.array(text)).otherwise(tokens_of(text))
    tried = F.filter("_toks", lambda t: ~t.isin(list(extra_words))
                     & ~F.coalesce(F.array_contains("_hidden", t), F.lit(False)))
    per_token = F.transform("_kept", lambda t: F.try_element_at(F.filter("_patterns", lambda p: _hit(t, p)),
                                                                F.lit(-1)))
    hit = F.try_element_at(F.filter(per_token, lambda h: h.isNotNull()), F.lit(-1))
    joined = (df.join(F.broadcast(pats), "Competitor", "left").withColumn("_toks", toks)
              .withColumn("_kept", tried)
              .withColumn("_hit", hit).drop("_patterns", "_hidden", "_toks", "_kept"))
    model, ctype, cfamily = _result(F.col("_hit"), F.lit(True))
    model = F.when(F.col("Competitor") == rules.OTHER_COMPETITOR, F.lit(rules.UNKNOWN_COMPANY)).otherwise(model)
    other = F.col("Competitor") == rules.OTHER_COMPETITOR
    ctype = F.when(other, F.lit("")).otherwise(ctype)
    cfamily = F.when(other, F.lit(rules.UNKNOWN_FAMILY)).otherwise(cfamily)
    return joined.withColumns(dict(zip(out, [model, ctype, cfamily]))).drop("_hit")


def kept_token_counts(df: DataFrame, words: DataFrame, extra_words: Sequence[str] = rules.DOMAIN_WORDS,
                      text_col: str = "Detailed_Description") -> DataFrame:
    """Occurrences of each description token the token matcher would try.

    Tokens that equal a dictionary word or a domain word (exactly,
    case-sensitively) are skipped. Tokens are counted before the dictionary is
    looked up, so a token that dominates the data is combined on the map side.
    """
    counts = (df.select(F.explode(tokens_of(F.col(text_col))).alias("token"))
              .where(~F.col("token").isin(list(extra_words)))
              .groupBy("token").agg(F.count(F.lit(1)).alias("occurrences")))
    return counts.join(words.select(F.col("word").alias("token")), "token", "left_anti")
