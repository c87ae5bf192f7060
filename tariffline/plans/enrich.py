"""The enrichment chain, in the order its rules depend on.

1. EUR conversion (later thresholds compare truncated EUR prices).
2. Non-positive quantities dropped, texts upper-cased (all later matching is case-sensitive).
3. Competitor and keyword type (the keyword type sees the text before rewrites).
4. Bock part numbers rewritten to family codes (the parts rules see them).
5. Catalog companies kept, spare parts excluded (the parts rules still see BITZER's spaces).
6. BITZER spaces joined by underscores, then model matching.
7. Defaults filled, catalog and keyword types consolidated.
8. Weight quantities replaced by medians of this batch, then the price floor.

Steps 1 to 7 are one plan that never shuffles the shipments (dimensions are
broadcast). The batch is then written once to a new folder under the shared checkpoint root,
because the exact median reads it several times; the median step shuffles only
the weight rows' distinct values and per-group bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffline import rules, schemas
from tariffline.functions.numeric import float_to_int
from tariffline.functions.text import competitor, join_spaces, keyword_type, rewrite_codes
from tariffline.functions.types import consolidated_type, overridden_type
from tariffline.operators.filters import drop_low_unit_price, drop_nonpositive_quantity
from tariffline.operators.fx import convert_currency, fill_daily_rates
from tariffline.operators.imputation import impute_weight_quantities
from tariffline.operators.matching import match_models, match_models_by_token
from tariffline.operators.parts import exclude_parts
from tariffline.session import new_run_dir


@dataclass(frozen=True)
class EnrichOptions:
    """Switches between the incremental enrichment (defaults) and the full-rebuild variant."""

    matcher: str = "longest"                      # 'longest' or 'token'
    type_overrides: bool = False                  # mark unreliable (competitor, type) pairs unknown
    exempt_units: Sequence[str] = rules.PRICE_FLOOR_EXEMPT_UNITS
    floats_to_ints: bool = False                  # make every double column an integer
    approximate_median: bool = False              # percentile_approx instead of the exact median
    on_missing_rate: str = "null"                 # 'null', 'raise' or 'carry'
    checkpoint: bool = True                       # write the batch once before the median step


NOTEBOOK = EnrichOptions(matcher="token", type_overrides=True,
                         exempt_units=rules.NOTEBOOK_EXEMPT_UNITS, floats_to_ints=True)


def upper_texts(df: DataFrame, columns: Sequence[str] = ("Indian_Importer", "Foreign_Exporter",
                                                        "Detailed_Description")) -> DataFrame:
    """Upper-case the importer, exporter and description; no trimming."""
    return df.withColumns({c: F.upper(F.col(c)) for c in columns})


def classify(df: DataFrame) -> DataFrame:
    """Add ``Competitor`` and the keyword type ``_keyword_type``."""
    return df.withColumns({"Competitor": competitor(F.col("Foreign_Exporter")),
                           "_keyword_type": keyword_type(F.col("Detailed_Description"))})


def rewrite_bock_codes(df: DataFrame) -> DataFrame:
    """Replace Bock part numbers in the description with model family codes."""
    d = F.coalesce(F.col("Detailed_Description"), F.lit(""))
    return df.withColumn("Detailed_Description",
                         F.when(F.col("Competitor") == rules.BOCK, rewrite_codes(d)).otherwise(F.col("Detailed_Description")))


def join_bitzer_tokens(df: DataFrame) -> DataFrame:
    """Turn spaces into underscores in BITZER descriptions, as the matcher expects."""
    d = F.coalesce(F.col("Detailed_Description"), F.lit(""))
    return df.withColumn("Detailed_Description",
                         F.when(F.col("Competitor") == rules.BITZER, join_spaces(d)).otherwise(F.col("Detailed_Description")))


def enrich_shipments(batch: DataFrame, catalog: DataFrame, rates: DataFrame,
                     options: EnrichOptions = EnrichOptions(), words: DataFrame | None = None,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Enrich a typed shipment batch into the 23 history columns (without Year and Month), after ``keep``.

    ``rates`` are the published working-day rates (``rate_date`` date, ``rate``);
    ``words`` is the dictionary the token matcher skips.
    """
    df = convert_currency(batch, fill_daily_rates(rates), on_missing=options.on_missing_rate).drop("rate")
    df = upper_texts(drop_nonpositive_quantity(df))
    df = rewrite_bock_codes(classify(df))
    df = exclude_parts(df, catalog)
    df = join_bitzer_tokens(df)
    if options.matcher == "token":
        df = match_models_by_token(df, catalog, words)
    elif options.matcher == "longest":
        df = match_models(df, catalog)
    else:
        raise ValueError("matcher must be 'longest' or 'token'")
    df = df.withColumns({
        "Detailed_Description": F.coalesce(F.col("Detailed_Description"), F.lit("")),
        "comp_family": F.coalesce(F.col("comp_family"), F.lit(rules.UNKNOWN_FAMILY)),
        "comp_types": consolidated_type(F.col("match_type"), F.col("_keyword_type")),
    })
    if options.type_overrides:
        df = df.withColumn("comp_types", overridden_type(F.col("Competitor"), F.col("comp_types")))
    if options.checkpoint:
        # The median step reads the batch several times; writing it once to a new
        # folder under the shared checkpoint root runs the chain above once, keeps
        # the later plans short and lets a lost executor resume from the files.
        spark = df.sparkSession
        path = new_run_dir(spark, "enrich")
        df.select(*keep, *schemas.SHIPMENT_FIELDS, *schemas.ENRICHMENT_FIELDS).write.parquet(path)
        df = spark.read.parquet(path)
    df = impute_weight_quantities(df, approximate=options.approximate_median)
    df = drop_low_unit_price(df, exempt_units=options.exempt_units)
    out = df.select(*keep, *schemas.SHIPMENT_FIELDS, *schemas.ENRICHMENT_FIELDS)
    if options.floats_to_ints:
        out = floats_to_ints(out)
    return out


def relabel(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """``history`` with the models, types and families that ``catalog`` gives its stored descriptions.

    ``relabelled`` tells whether any of the three changed. All other values stay as stored.
    """
    labels = ("models", "comp_types", "comp_family")
    old = history.withColumnsRenamed({c: f"_old_{c}" for c in labels})
    new = match_models(old, catalog).withColumns({
        "comp_family": F.coalesce("comp_family", F.lit(rules.UNKNOWN_FAMILY)),
        "comp_types": consolidated_type(F.col("match_type"), keyword_type(F.col("Detailed_Description")))})
    same = F.lit(True)
    for c in labels:
        same &= F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return new.select(*history.columns, (~same).alias("relabelled"))


def floats_to_ints(df: DataFrame) -> DataFrame:
    """Every double or float column becomes bigint: null and NaN give 0, fractions truncate."""
    floats = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")]
    return df.withColumns({c: float_to_int(F.col(f"`{c}`")) for c in floats})
