"""Row filters of the load and the enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline import rules
from tariffline.functions.text import contains_any, is_car_maker


def exclude_car_makers(df: DataFrame, makers: Sequence[str] = rules.CAR_MAKERS,
                       col: str = "Foreign_Exporter") -> DataFrame:
    """Drop rows whose exporter contains a car maker's name, ignoring case; null exporters stay."""
    return df.where(~is_car_maker(F.col(col), makers))


def drop_nonpositive_quantity(df: DataFrame, col: str = "Quantity") -> DataFrame:
    """Drop lines with zero or negative quantity; a missing quantity stays."""
    q = F.col(col)
    return df.where(q.isNull() | (q > 0))


def is_low_unit_price(floor: float = rules.PRICE_FLOOR_EUR,
                      exempt_units: Sequence[str] = rules.PRICE_FLOOR_EXEMPT_UNITS) -> Column:
    """True for lines whose EUR unit price is at most ``floor`` unless their unit is exempt.

    A null price is not low; a null unit is not exempt; units compare exactly.
    """
    exempt = F.coalesce(F.col("Quantity_Units").isin(list(exempt_units)), F.lit(False))
    return F.coalesce(F.col("Euros_Unit_Price") <= floor, F.lit(False)) & ~exempt


def drop_low_unit_price(df: DataFrame, floor: float = rules.PRICE_FLOOR_EUR,
                        exempt_units: Sequence[str] = rules.PRICE_FLOOR_EXEMPT_UNITS) -> DataFrame:
    """Drop lines with a low EUR unit price, see ``is_low_unit_price``."""
    return df.where(~is_low_unit_price(floor, exempt_units))


def catalog_companies(catalog: DataFrame) -> DataFrame:
    """Distinct companies of the catalog, the competitors the rules cover."""
    return catalog.select(F.col("company").alias("Competitor")).where(F.col("Competitor").isNotNull()).distinct()


def keep_catalog_companies(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep rows whose competitor is a catalog company (exact text); drops ``Other``."""
    return df.join(F.broadcast(catalog_companies(catalog)), "Competitor", "left_semi")


def slice_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows for which ``predicate`` is true; a null outcome counts as false."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def split_at_date(df: DataFrame, cutoff: str, model: str, date_col: str = "Date") -> DataFrame:
    """One model's rows labelled ``before`` or ``after`` a cut-off; the cut-off day is in neither."""
    d, c = F.col(date_col), F.lit(cutoff).cast("date")
    side = F.when(d < c, F.lit("before")).when(d > c, F.lit("after"))
    return df.where(F.col("models") == model).withColumn("side", side).where(F.col("side").isNotNull())


def unexpected_types(df: DataFrame, allowed: Sequence[str] = rules.EXPECTED_TYPES) -> DataFrame:
    """Rows whose compressor type is none of the expected labels (null included)."""
    return df.where(~F.coalesce(F.col("comp_types").isin(list(allowed)), F.lit(False)))


def unmatched_descriptions(df: DataFrame, company: str = "Siam",
                           codes: Sequence[str] = rules.SIAM_MODEL_CODES) -> DataFrame:
    """One company's rows whose description contains none of the given model codes."""
    desc = F.col("Detailed_Description")
    return df.where((F.col("Competitor") == company)
                    & ~F.coalesce(contains_any(desc, codes), F.lit(False)))
