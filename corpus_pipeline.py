"""The corpus pipeline: documents pass from stage to stage, each on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import dedup, packing, quality, secrets, similar
from tripmart.llm.rows import ROW_KEY, keep_rows, read_documents, with_row_key
from tripmart.session import new_run_dir
from tripmart.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that their labelled neighbours vote down."""
    return quality.keep_good(docs, quality.train(docs, read_table(spark, sf_dir, "labels")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    keyed = with_row_key(docs)
    return keep_rows(keyed, dedup.exact_duplicates(keyed, carry=ROW_KEY).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents linked by similar five-word shingles, keep the one with the smallest id."""
    keyed = with_row_key(docs)
    return keep_rows(keyed, similar.near_duplicates(keyed).filter("kept"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts and count the characters anew; every document stays."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in token sequences of equal capacity; returns one row per piece."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the document table, writing and rereading what it keeps."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_run_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
