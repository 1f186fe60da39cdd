"""Monthly trip files picked up as a stream and merged insert-only into the feed's target table.

Each run processes every file not yet recorded in the checkpoint
(``availableNow``), so a scheduler can start it after files land and a
restart resumes where it stopped.  There is no watermark: late months are
always accepted.  A batch keeps, per fingerprint, only the rows of its
earliest file; the merge then skips fingerprints already in the target, so a
replayed batch or a re-delivered file adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.operators.merge import earliest_file_rows
from tripmart.plans.loading import batch_months, ensure_target, fingerprinted, merge_insert_only, target_table

CSV_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def read_file_stream(spark: SparkSession, folder: str, feed: feeds.Feed, fmt: str = "csv",
                     files_per_trigger: int | None = None) -> DataFrame:
    """New files of a folder as a stream, read with the feed's declared schema, plus ``filename``."""
    reader = spark.readStream.schema(feed.schema)
    if fmt == "csv":
        reader = reader.options(header=True, mode="FAILFAST", timestampNTZFormat=CSV_TIMESTAMP)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.format(fmt).load(folder)
    return stream.select(*feed.column_names, F.col("_metadata.file_name").alias("filename"))


def ingest_files(spark: SparkSession, folder: str, feed: feeds.Feed, table: str, checkpoint: str,
                 fmt: str = "csv", files_per_trigger: int | None = None) -> DataFrame:
    """Load every newly arrived file of ``folder`` into ``table`` once; returns the target."""
    ensure_target(spark, table, feed)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_insert_only(spark, table, earliest_file_rows(fingerprinted(batch, feed)), batch_months(batch, feed))

    (read_file_stream(spark, folder, feed, fmt, files_per_trigger).writeStream
     .foreachBatch(handle).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    spark.catalog.refreshTable(table)
    return target_table(spark, table, feed)
