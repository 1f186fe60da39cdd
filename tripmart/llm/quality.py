"""Text quality: labelled neighbours in a latent space vote, each with the weight of its similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.labels import fold, labelled_sample
from tripmart.llm.rows import read_documents
from tripmart.llm.words import find_words, text_slices
from tripmart.sources.tables import read_table

# Each byte's class: how a text is written, whatever its language.  Letters beyond ASCII count as lower case.
CLASSES = np.full(256, 0, np.int32)
for _number, _bytes in enumerate([b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\r\v\f", b".", b",;:", b"!?",
                                  b"'\"`", b"()[]{}<>", b"|", b"#$%&*+=@^~\\", b"/", b"-_"], 1):
    CLASSES[list(_bytes)] = _number
WIDTH = 14
# Terms: every triple of classes, then words that repeat the one before them, and words that don't.
REPEATED = WIDTH ** 3
TERMS = REPEATED + 2


def term_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Damped term frequencies of each text of a slice, as rows of ``TERMS`` numbers."""
    texts = len(offsets) - 1
    counts = np.zeros((texts, TERMS), np.float32)
    classes, words = CLASSES[data], find_words(data, offsets)
    same = np.zeros(len(words.starts), np.int64)
    if len(same) > 1:
        hashes = words.hashes()
        same[1:] = hashes[1:] == hashes[:-1]
    same[words.offsets[:-1][np.diff(words.offsets) > 0]] = 0
    triples = (classes[:-2] * WIDTH + classes[1:-1]) * WIDTH + classes[2:] if len(data) > 2 else classes[:0]
    for i in range(texts):
        first, last = offsets[i], max(offsets[i], offsets[i + 1] - 2)
        counts[i, :REPEATED] = np.bincount(triples[first:last], minlength=REPEATED)
        repeated = same[words.offsets[i]:words.offsets[i + 1]].sum()
        counts[i, REPEATED:] = 4 * repeated, words.offsets[i + 1] - words.offsets[i] - repeated
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts / totals)


@dataclass
class NeighbourModel:
    """Labelled vectors in the latent space, and the way there from term counts."""

    weights: np.ndarray      # of the terms
    directions: np.ndarray   # terms x dimensions
    vectors: np.ndarray      # labelled documents x dimensions, of length 1
    labels: np.ndarray
    neighbours: int
    prior: float

    def place(self, counts: np.ndarray) -> np.ndarray:
        vectors = (counts * self.weights) @ self.directions
        lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
        return vectors / np.where(lengths > 0, lengths, 1)

    def scores(self, counts: np.ndarray, block: int = 256) -> np.ndarray:
        """The share of label 1 among the nearest labelled vectors, weighted by cosine; a text with no terms gets the prior."""
        found = np.full(len(counts), self.prior)
        if not len(self.labels):
            return found
        placed, near = self.place(counts), min(self.neighbours, len(self.labels))
        for at in range(0, len(placed), block):
            cosines = placed[at:at + block] @ self.vectors.T
            nearest = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
            weights = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(float) ** 8
            total = weights.sum(axis=1)
            votes = (weights * self.labels[nearest]).sum(axis=1)
            found[at:at + block] = np.where(total > 0, votes / np.where(total > 0, total, 1), self.prior)
        return np.clip(found, 0, 1)


def _counts(texts: pa.Array) -> Iterator[np.ndarray]:
    for data, offsets in text_slices(texts):
        for first in range(0, len(offsets) - 1, 1024):
            part = offsets[first:first + 1025]
            yield term_counts(data[part[0]:part[-1]], part - part[0])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 6000,
          dimensions: int = 32, neighbours: int = 15) -> NeighbourModel:
    """Place at most ``most`` labelled documents in a latent space of their terms.

    The terms' inverse document frequencies and the directions of most variation
    come from the same documents.  Without any labels every score is 0.5.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.astype(np.float16).tobytes() for part in _counts(batch.column(0)) for row in part]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["counts", "label"])

    sample = (labelled_sample(docs, labels, label, most).select("text", "label")
              .mapInArrow(count, "counts binary, label int").toArrow())
    known = sample.column("label").to_numpy().astype(float)
    counts = np.frombuffer(b"".join(sample.column("counts").to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    used = (counts > 0).sum(axis=0)
    weights = np.where(used > 0, np.log((1 + len(counts)) / (1 + used)) + 1, 0).astype(np.float32)
    weighted = counts * weights
    terms = np.flatnonzero(used)
    _, axes = np.linalg.eigh(weighted[:, terms].T @ weighted[:, terms]) if len(terms) else (None, np.zeros((0, 0)))
    directions = np.zeros((TERMS, min(dimensions, len(terms))), np.float32)
    directions[terms] = axes[:, ::-1][:, :dimensions]
    model = NeighbourModel(weights, directions, np.zeros((0, dimensions)), known, neighbours,
                           float(known.mean()) if len(known) else 0.5)
    model.vectors = model.place(counts)
    return model


def score_quality(docs: DataFrame, model: NeighbourModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document; NULL and empty texts get the share of good labels."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(part) for part in _counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([[], *scores]))], ["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: NeighbourModel, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The rows whose score is at least ``least``."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([[], *(shared.value.scores(part) for part in _counts(batch.column(at)))])
            yield batch.filter(pa.array(scores >= least))

    return docs.mapInArrow(keep, docs.schema)


def run_score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents outside fold 0."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
