"""The published history: reading it back and writing new typed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tariffline import schemas
from tariffline.functions.dates import parse_iso_date
from tariffline.operators.incremental import merge_history


def read_history_valid(history: DataFrame, observation: Observation | None = None) -> DataFrame:
    """History rows whose date parses as an ISO calendar date, with the date typed.

    When an ``Observation`` is given, the number of dropped rows is recorded
    under ``dropped_rows`` as the rows stream past, without a second scan.
    """
    parsed = history.withColumn("Date", parse_iso_date(F.col("Date")))
    if observation is not None:
        parsed = parsed.observe(observation, F.count_if(F.col("Date").isNull()).alias("dropped_rows"))
    return parsed.where(F.col("Date").isNotNull())


def read_history_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a history exported as CSV with a header; whitespace is kept as written."""
    return (spark.read.option("header", True).option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("inferSchema", True).csv(path))


def history_snapshot(history: DataFrame) -> DataFrame:
    """Typed, deduplicated history: valid dates only, one row per whole-row duplicate group."""
    typed = read_history_valid(history).select(*schemas.HISTORY_FIELDS)
    return merge_history(typed)


def write_history_snapshot(history: DataFrame, path: str) -> DataFrame:
    """Write ``history`` as a new Parquet snapshot partitioned by Year and Month; return it read back.

    ``path`` must be a new location: the snapshot being read is never
    overwritten, because Spark reads its input lazily while writing.
    """
    rows = history.select(*schemas.HISTORY_FIELDS)
    (rows.hint("rebalance", "Year", "Month")
     .write.mode("errorifexists").partitionBy("Year", "Month").parquet(path))
    return read_snapshot(history.sparkSession, path, rows.schema)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a history snapshot back with the 25 columns in history order.

    With ``schema`` given, an empty snapshot reads as an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).select(*schemas.HISTORY_FIELDS)


def write_history_csv(history: DataFrame, path: str) -> None:
    """Export the history as CSV with a header, keeping leading and trailing spaces."""
    (history.write.mode("errorifexists").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
