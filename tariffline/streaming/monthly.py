"""Continuously maintained monthly EUR, quantity and line totals per competitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tariffline.operators.fx import fill_daily_rates
from tariffline.operators.monthly import monthly_totals, prepare_monthly_rows
from tariffline.sources.workbooks import standardize_shipments
from tariffline.streaming.ingest import landed_rows


def monthly_totals_stream(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Running monthly totals of a stream of raw shipment rows.

    No watermark is set: a row of any lateness updates its month. The state
    holds one entry per (year, month, competitor), which grows with the
    calendar, not with the rows.
    """
    return monthly_totals(prepare_monthly_rows(standardize_shipments(rows), fill_daily_rates(rates)))


def start_monthly_totals(spark: SparkSession, landing_dir: str, schema: StructType, rates: DataFrame,
                         table_path: str, checkpoint: str, files_per_batch: int = 100,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the totals in checkpointed state and write the complete result after every batch.

    Results are kept by batch; ``read_monthly_totals`` returns the latest. A batch replayed after a restart
    writes the same totals again, so nothing is counted twice.
    """
    totals = monthly_totals_stream(landed_rows(spark, landing_dir, schema, files_per_batch), rates)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(table_path)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_monthly_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The totals after the latest batch: one row per year, month and competitor."""
    kept = spark.read.parquet(table_path)
    latest = kept.select(F.max("batch")).scalar()
    return kept.where(F.col("batch") == latest).drop("batch").distinct()
