"""Labelled documents to learn from: the folds, and a bounded sample joined to the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.rows import ROW_KEY, with_row_key

FOLDS = 5


def fold(id_col: str = "doc_id") -> Column:
    """The fold of a document, 0 to 4, from its id alone; documents without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % FOLDS, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``most`` labelled documents outside fold 0, as ``text``, ``label`` and ``fold``.

    Ids are chosen by a hash, so the sample is spread evenly.  Only the chosen
    ids travel to the texts, which stay where they are.  An id with several
    labels counts with the largest; NULL labels don't count.  Of documents with
    the same id, only the first row counts.
    """
    chosen = (labels.filter(F.col(label).isNotNull() & F.col(id_col).isNotNull() & (fold(id_col) != 0))
              .groupBy(F.col(id_col).alias("doc_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    texts = with_row_key(docs).select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), *ROW_KEY)
    rows = (texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min(F.struct(*ROW_KEY)).alias("row"))
            .select("label", "row.*"))
    return texts.join(F.broadcast(rows), ROW_KEY).select("text", "label", fold().cast("int").alias("fold"))
