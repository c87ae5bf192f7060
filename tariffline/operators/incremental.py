"""Incremental history maintenance: valid history, high-water mark, replay and merge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffline import rules
from tariffline.functions.dates import months_before

#: Equal rows are looked for by hash first. A list of hashes modulo this number is small enough for every task.
SLOTS = 1 << 21


def latest_date(df: DataFrame, date_col: str = "Date") -> Column:
    """The latest date of ``df`` as a scalar subquery (null for an empty table)."""
    return df.select(F.max(date_col)).scalar()


def split_increment(raw: DataFrame, history: DataFrame) -> DataFrame:
    """Rows dated strictly after the latest valid history date; all rows when there is none.

    ``history`` must already be typed (see ``read_history_valid``). Rows dated on
    or before the mark are never new, however late they arrived.
    """
    mark = latest_date(history)
    return raw.where(mark.isNull() | (F.col("Date") > mark))


def replay_last_month(raw: DataFrame, history: DataFrame, drop_boundary: bool = False) -> tuple[DataFrame, DataFrame]:
    """(new side, history side) of a rerun without new data.

    The new side is the raw rows of the last month (after ``R - 1 month``,
    ``R`` the latest raw date). The history side keeps every row up to and
    including that cutoff; with ``drop_boundary`` it instead keeps rows
    strictly before ``H - 1 month``, ``H`` the latest history date.
    """
    cutoff = months_before(latest_date(raw), 1)
    new = raw.where(F.col("Date") > cutoff)
    if drop_boundary:
        old = history.where(F.col("Date") < months_before(latest_date(history), 1))
    else:
        old = history.where(F.col("Date") <= cutoff)
    return new, old


def trailing_months(df: DataFrame, months: int = 3, date_col: str = "Date") -> DataFrame:
    """Rows dated after the latest date minus ``months`` months."""
    return df.where(F.col(date_col) > months_before(latest_date(df, date_col), months))


def merge_history(history: DataFrame, *batches: DataFrame) -> DataFrame:
    """Union by column name, then keep one row of each group of whole-row duplicates.

    Nulls compare equal to nulls. Duplicates are combined map-side before the
    shuffle, so a heavily repeated row does not load a single task.
    """
    merged = history
    for batch in batches:
        merged = merged.unionByName(batch, allowMissingColumns=True)
    return merged.dropDuplicates()


def _slots(hashes: DataFrame) -> DataFrame:
    """The slots of the column ``_hash``, each once."""
    return hashes.select(F.pmod("_hash", F.lit(SLOTS)).alias("_slot")).distinct()


def _in_slots(hashed: DataFrame, slots: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``_hash`` falls in one of ``slots``, or with ``left_anti`` all others; no row is exchanged."""
    return hashed.join(F.broadcast(slots), F.pmod("_hash", F.lit(SLOTS)) == F.col("_slot"), how)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row of each group of whole-row duplicates, as ``merge_history`` keeps them.

    Only hashes are exchanged, and the rows whose hash shares its slot with a repeated one. This suits large
    tables with few duplicates that are cheap to read more than once.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    repeated = _slots(hashed.groupBy("_hash").agg(F.count("*").alias("copies")).where("copies > 1"))
    single = _in_slots(hashed, repeated, "left_anti")
    return single.unionByName(_in_slots(hashed, repeated).dropDuplicates()).drop("_hash")


def without_known(batch: DataFrame, history: DataFrame) -> DataFrame:
    """The rows of ``batch`` that no row of ``history`` equals in every column of ``batch``.

    ``''`` counts as null, since stored text may have lost the difference, and weight lines are compared
    without their quantity, which is a median of the batch they came in. Only rows with a hash in a slot
    that both sides have are exchanged and compared; they are gathered by month again, the others stay in place.
    """
    def values(df: DataFrame) -> Column:
        weight = F.coalesce(F.col("Quantity_Units").isin(list(rules.WEIGHT_UNITS)), F.lit(False))
        fields = [F.when(~weight, F.col(c)) if c == "Quantity" else F.nullif(c, F.lit("")) if kind == "string" else F.col(c)
                  for c, kind in batch.dtypes]
        return F.struct(*(field.alias(f"f{i}") for i, field in enumerate(fields)))

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("_values", values(df)).withColumn("_hash", F.xxhash64("_values"))

    rows, known = keyed(batch), keyed(history)
    shared = _slots(rows.select("_hash").distinct().join(known.select("_hash").distinct(), "_hash"))
    stored = _in_slots(known, shared).select(F.col("_hash").alias("_known_hash"), F.col("_values").alias("_known"))
    same = (F.col("_hash") == F.col("_known_hash")) & F.col("_values").eqNullSafe(F.col("_known"))
    compared = _in_slots(rows, shared).join(stored, same, "left_anti").hint("rebalance", "Year", "Month")
    return _in_slots(rows, shared, "left_anti").unionByName(compared).drop("_values", "_hash")


def add_year_month(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add ``Year`` and ``Month`` of the date (null for a null date)."""
    d = F.col(date_col)
    return df.withColumns({"Year": F.year(d).cast("int"), "Month": F.month(d).cast("int")})


def latest_period(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """One row: year and month of the single latest date, both from that same date."""
    m = F.max(date_col)
    return df.agg(F.year(m).cast("int").alias("Year"), F.month(m).cast("int").alias("Month"))
