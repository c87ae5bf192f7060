"""Continuous ingest of landed workbook rows into the typed shipments table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tariffline.sources.workbooks import align_shipments, workbook_flags


def landed_rows(spark: SparkSession, landing_dir: str, schema: StructType,
                files_per_batch: int = 100) -> DataFrame:
    """Landed shipment files as a stream, oldest file first.

    Files count however old they are beside the newest one: by default the
    source skips those more than a week older, which would lose late arrivals.
    """
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).option("maxFileAge", "36500d").parquet(landing_dir))


def typed_stream(rows: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """The ingest rules applied to a stream of raw rows (year folders, dates, origin fill)."""
    return align_shipments(rows, workbook_flags(workbook_files), keep=("loaded_at",))


def start_ingest(spark: SparkSession, landing_dir: str, schema: StructType, workbook_files: DataFrame,
                 table_path: str, checkpoint: str, files_per_batch: int = 100,
                 available_now: bool = True) -> StreamingQuery:
    """Append typed rows to a Parquet table; the file sink's log makes each batch land once.

    With ``available_now`` the query processes what has landed and stops;
    started again on the same checkpoint it continues with newer files only.
    """
    typed = typed_stream(landed_rows(spark, landing_dir, schema, files_per_batch), workbook_files)
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
