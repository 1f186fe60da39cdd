"""Reading the corpus and naming its rows, so that decisions on a few columns can be applied to whole rows."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import shared_dir
from tripmart.sources.tables import read_table

# Columns that name a row: a hash of its file's path and its place in the file.
ROW_KEY = ["__row_file", "__row_place"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name), F.lit(""))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY`` columns that stay the same each time the rows are read.

    Rows read from files are named by file and place.  Other rows are numbered
    once and checkpointed with their number.
    """
    file_key, place = ROW_KEY
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path").alias(file_key),
                           F.col("_metadata.row_index").alias(place))
    except AnalysisException:
        shared_dir(docs.sparkSession)
        return docs.select("*", F.lit(0).cast("long").alias(file_key),
                           F.monotonically_increasing_id().alias(place)).checkpoint()


def keep_rows(keyed: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (from ``with_row_key``) whose key is in ``kept``, without the key."""
    return keyed.join(kept.select(*ROW_KEY), ROW_KEY, "left_semi").drop(*ROW_KEY)
