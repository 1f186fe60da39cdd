"""Exact deduplication: sorted runs of text digests, merged round by round in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.rows import read_documents, text_or_empty
from tripmart.session import shared_dir

# Runs of these characters count as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
# What two entries must share to be merged: the digest, and two checks that verify it.
IDENTITY = ["text_sha256", "check_hash", "check_length"]


def digest_entries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   carry: list[str] | None = None) -> DataFrame:
    """One small entry per document: id, digest with its checks, the run (input partition) it belongs to."""
    clean = F.regexp_replace(text_or_empty(text_col), WHITE_SPACE, " ")
    named = docs.select(F.col(id_col).alias("doc_id"), clean.alias("clean"), *(carry or []))
    return named.select(
        "doc_id", F.sha2("clean", 256).alias("text_sha256"), F.xxhash64("clean").alias("check_hash"),
        F.length("clean").alias("check_length"), F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("entry"), *(carry or []))


def merge_runs(entries: DataFrame, fan_in: int = 8) -> DataFrame:
    """Merge all runs into one list of distinct texts with the smallest id and the number of copies.

    Each input partition first reduces its entries to a run sorted by digest.  In
    every round, ``fan_in`` neighbouring runs merge and equal digests keep their
    smallest id, so a text with any number of copies crosses the network at most
    once per run and round.  A run is spread over tasks by digest, so the last
    one is never held by a single task.
    """
    # NULL ids sort last; of rows repeated with their id, the first entry stays.
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "entry")
    runs = (entries.agg(F.max("run")).first()[0] or 0) + 1
    merged = entries.groupBy("run", *IDENTITY).agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("group_size"))
    while runs > 1:
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                  .groupBy("run", *IDENTITY).agg(F.min("first").alias("first"), F.sum("group_size").alias("group_size")))
        runs = -(-runs // fan_in)
    return merged.drop("run")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: list[str] | None = None, fan_in: int = 8) -> DataFrame:
    """For each document, which of its exact copies stays.

    Texts are equal when they are identical after each run of white space is
    replaced by one space; NULL counts as empty.  The copy with the smallest id
    stays (NULL ids last); of rows that repeat the same id and text, exactly one
    is marked ``kept``.  Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` and the columns named in ``carry``.
    """
    shared_dir(docs.sparkSession)
    entries = digest_entries(docs, id_col, text_col, carry).checkpoint()
    return entries.join(merge_runs(entries, fan_in), IDENTITY).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("entry") == F.col("first.entry")).alias("kept"), "text_sha256", *(carry or []))


def run_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies in the document table."""
    return exact_duplicates(read_documents(spark, data_dir))


# The same result, stated in SQL.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM digests WINDOW w AS (PARTITION BY text_sha256)
"""
