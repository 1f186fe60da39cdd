"""Toxicity: boosted trees over dense features of a text, with isotonic calibration.

The lexicon is learnt from the labels.  It holds words and beginnings of words,
so inflected and compounded forms of an insult count in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.labels import fold, labelled_sample
from tripmart.llm.rows import read_documents
from tripmart.llm.words import Words, find_words, text_slices
from tripmart.session import shared_dir
from tripmart.sources.tables import read_table

# Beginnings of words are counted in bytes; None stands for the whole word.
BEGINNINGS = (4, 5, 6, 7, 8, 9, None)
# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = "you your yours yourself u ur tu toi te ton ta tes vous votre vos du dich dir dein deine ihr euch euer tú ti usted ustedes vosotros"
NEAR = 4
FEATURES = ["words", "lexicon_words", "lexicon_density", "lexicon_entries", "lexicon_near_person", "capitals",
            "exclamations", "questions", "obfuscated"]
FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


def _hash_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return np.sort(find_words(data, np.array([0, len(data)])).hashes())


def bare_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words without the punctuation around them: ASCII marks count as white space."""
    plain = data.copy()
    plain[((data < 48) | ((data > 57) & (data < 65)) | ((data > 90) & (data < 97)) | ((data > 122) & (data < 128)))] = 32
    return find_words(plain, offsets)


def entry_hashes(words: Words) -> np.ndarray:
    """For each word, the hash of each of its ``BEGINNINGS``; 0 where the word is not longer than the beginning."""
    lengths = words.ends - words.starts
    return np.stack([words.hashes(n) if n is None else np.where(lengths > n, words.hashes(n) + np.uint64(n), 0)
                     for n in BEGINNINGS], axis=1)


def evidence(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How surprising it is that so many of the texts with an entry are toxic, in nats; 0 if they are not more than usual."""
    both = toxic + clean
    with np.errstate(divide="ignore", invalid="ignore"):
        own = toxic / both
        found = toxic * np.log(own / share) + np.where(clean > 0, clean * np.log((1 - own) / (1 - share)), 0)
    return np.where((toxic > 0) & (own > 0.7), np.nan_to_num(found), 0)


@dataclass
class Lexicon:
    """Entries as sorted hashes, with the toxic and clean training texts that hold each."""

    entries: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float
    least: float = 9.0

    def known(self, label: int | None = None) -> np.ndarray:
        """The entries with enough evidence; for a training text, without what that text itself adds."""
        toxic = self.toxic - (label == 1)
        clean = np.maximum(self.clean - (label == 0), 0)
        return self.entries[evidence(toxic, clean, self.share) >= self.least]


def member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    if not len(of):
        return np.zeros(values.shape, bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def dense_features(data: np.ndarray, offsets: np.ndarray, entries: np.ndarray, persons: np.ndarray) -> np.ndarray:
    """A row of ``FEATURES`` for each text of a slice."""
    words = bare_words(data, offsets)
    texts, count = words.texts(), np.maximum(np.diff(words.offsets), 1)
    number = len(offsets) - 1
    each = lambda flags, of=texts: np.bincount(of, flags, minlength=number)
    hashes = entry_hashes(words)
    hit = member(hashes, entries)
    listed = hit.any(axis=1)
    # Places of words that address the reader; a listed word near one in the same text counts as aimed.
    person = np.flatnonzero(member(hashes[:, -1], persons))
    here = np.flatnonzero(listed)
    aimed = np.zeros(len(listed), bool)
    if len(person):
        after = np.searchsorted(person, here)
        for side in (np.minimum(after, len(person) - 1), np.maximum(after - 1, 0)):
            aimed[here] |= (np.abs(person[side] - here) <= NEAR) & (texts[person[side]] == texts[here])
    distinct = np.unique(np.stack([texts[listed], hashes[listed, -1].view(np.int64)], axis=1), axis=0)[:, 0]
    byte_text = np.repeat(np.arange(number), np.diff(offsets))
    chars = np.maximum(np.diff(offsets), 1)
    marks = lambda *values: each(np.isin(data, values), byte_text)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    # A digit or a masking sign between letters, as in words written to slip past a filter.
    masked = np.zeros(len(data), bool)
    if len(data) > 2:
        masked[1:-1] = letter[:-2] & letter[2:] & np.isin(data[1:-1], list(b"0134578@$*!"))
    return np.stack([
        count, each(listed), each(listed) / count, np.bincount(distinct, minlength=number), each(aimed),
        each((data >= 65) & (data <= 90), byte_text) / chars, marks(33) / chars, marks(63) / chars,
        each(masked, byte_text) / count], axis=1).astype(float)


def learn_lexicon(sample: DataFrame, support: int = 3) -> Lexicon:
    """Entries that tell toxic from clean texts, found in a bounded sample with ``text`` and ``label``.

    Only entries of at least ``support`` toxic texts are counted in the clean ones.
    """

    def count(wanted: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data, offsets in text_slices(batch.column(0)):
                    words = bare_words(data, offsets)
                    hashes = entry_hashes(words)
                    texts = np.repeat(words.texts(), hashes.shape[1])
                    flat = hashes.ravel()
                    use = flat != 0 if wanted is None else member(flat, wanted)
                    order = np.lexsort((texts[use], flat[use]))
                    flat, texts = flat[use][order], texts[use][order]
                    first = np.ones(len(flat), bool)
                    first[1:] = (flat[1:] != flat[:-1]) | (texts[1:] != texts[:-1])
                    entries, counts = np.unique(flat[first], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(entries.view(np.int64)), pa.array(counts)], ["entry", "texts"])
        return run

    def counted(label: int, wanted=None, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        table = (sample.filter(F.col("label") == label).select("text").mapInArrow(count(wanted), "entry long, texts long")
                 .groupBy("entry").agg(F.sum("texts").alias("texts")).filter(F.col("texts") >= least).toArrow())
        entries = table.column("entry").to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(entries)
        return entries[order], table.column("texts").to_numpy()[order]

    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    entries, toxic = counted(1, least=support)
    also, clean = counted(0, wanted=entries)
    both = np.zeros(len(entries))
    both[np.searchsorted(entries, also)] = clean
    return Lexicon(entries, toxic.astype(float), both, sizes.get(1, 0) / max(1, sum(sizes.values())))


@dataclass
class ToxicityModel:
    """The lexicon's entries, the trees over the features, and the calibration of their scores."""

    entries: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def _featured(rows: DataFrame, entries: dict[int | None, np.ndarray], keep: str) -> DataFrame:
    """Features of ``text``, with the column ``keep``; ``entries`` are chosen by its value if it has several keys."""
    kind = rows.schema[keep].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        persons = _hash_words(SECOND_PERSON)
        for batch in batches:
            parts = list(text_slices(batch.column(0)))
            found = {k: np.concatenate([np.zeros((0, len(FEATURES))), *(dense_features(d, o, e, persons) for d, o in parts)])
                     for k, e in entries.items()}
            rows = found[None] if None in found else np.where(batch.column(1).to_numpy()[:, None] == 1, found[1], found[0])
            yield pa.RecordBatch.from_arrays([batch.column(1), *map(pa.array, np.ascontiguousarray(rows.T))], [keep, *FEATURES])

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return vectors.transform(rows.select("text", keep).mapInArrow(run, f"{keep} {kind}, {FEATURE_SCHEMA}")).select(keep, "features")


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 12_000) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents; without both labels every score is the share of toxic ones, 0 or 1, or 0.

    The trees are shallow and few, so their scores on the sample also serve to calibrate them.
    """
    shared_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label, most).checkpoint()
    if sample.select("label").distinct().count() < 2:
        return ToxicityModel(np.zeros(0, np.uint64), None, None)
    lexicon = learn_lexicon(sample)
    rows = _featured(sample.select("text", F.col("label").cast("double").alias("label")),
                     {0: lexicon.known(0), 1: lexicon.known(1)}, "label")
    rows = rows.checkpoint()
    trees = GBTClassifier(maxIter=12, maxDepth=3, seed=5).fit(rows)
    scored = trees.transform(rows).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(lexicon.known(), trees, IsotonicRegression(featuresCol="raw").fit(scored))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document; NULL counts as an empty text."""
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("doc_id"))
    if model.trees is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    scored = model.trees.transform(_featured(texts, {None: model.entries}, "doc_id"))
    raw = scored.select("doc_id", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select("doc_id", F.col("prediction").alias("score"))


def run_score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents outside fold 0."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(docs, train(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
