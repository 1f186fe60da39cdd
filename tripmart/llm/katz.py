"""Language-model scores: runs of words with Good-Turing discounts, backing off to shorter runs after Katz.

Texts stay together in blocks of a few megabytes.  A block asks the partitioned
count tables only for the distinct words and runs that it holds, and gets one
number back for each, so neither tokens nor tables travel whole.  Runs are
scored level by level: a block sends each run of n words with what the level
below answered, the probability to back off to.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.rows import read_documents
from tripmart.llm.words import STEP, find_words, mix, text_slices
from tripmart.session import shared_dir

BLOCK_BYTES = 6 << 20
ENTRIES_PER_BUCKET = 2_000_000
# Hash of the mark for a text's end.
END = np.uint64(0x5EED0E4D)
# Name of what stands before a text's first word.
BEGINNING = np.uint64(1 << 62)
# Counts above this are trusted as they are.
TRUSTED = 5
ADDED = 0.1


def squeeze(values: np.ndarray) -> bytes:
    """Compressed numbers, byte by byte: all lowest bytes first, then the next."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize)
    return zstandard.compress(np.ascontiguousarray(planes.T).tobytes(), 1)


def expand(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def steps(ascending: np.ndarray) -> np.ndarray:
    return np.diff(ascending, prepend=np.uint64(0))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets are ranges of hashes, so sorted hashes have sorted buckets."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def by_frequency(occurs: np.ndarray) -> np.ndarray:
    return np.argsort(-occurs.astype(np.int64), kind="stable")


def token_blocks(docs: DataFrame, learns: str) -> DataFrame:
    """Texts in blocks: their ids and ends, tokens as numbers by frequency, and the words' hashes with how often they occur, in all and in held-out texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, learn, at = batch.column(0), batch.column(2).to_numpy(zero_copy_only=False), 0
            for data, offsets in text_slices(batch.column(1), BLOCK_BYTES):
                words, number = find_words(data, offsets), len(offsets) - 1
                texts = words.texts()
                tokens = np.full(len(texts) + number, END)
                tokens[np.arange(len(texts)) + texts] = words.hashes()
                ends = words.offsets[1:] + np.arange(1, number + 1)
                taught = np.repeat(learn[at:at + number], np.diff(ends, prepend=0))
                listed, places = np.unique(tokens, return_inverse=True)
                counts = np.bincount(places, taught, len(listed)).astype(np.uint32)
                # Frequent words get small numbers, which take little room.
                occurs = np.bincount(places, minlength=len(listed)).astype(np.uint32)
                number_of = np.empty(len(listed), np.uint32)
                number_of[by_frequency(occurs)] = np.arange(len(listed))
                row = [block, ids.slice(at, number), ends, learn[at:at + number].astype(np.int64), len(tokens), int(counts.sum()),
                       squeeze(number_of[places]), squeeze(steps(listed)), squeeze(occurs), squeeze(occurs - counts)]
                kinds = [pa.int64(), pa.list_(ids.type), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64(),
                         *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v.to_pylist() if isinstance(v, pa.Array) else v], k) for v, k in zip(row, kinds)],
                    ["block", "ids", "ends", "learns", "tokens", "taught", "numbers", "words", "occurs", "held"])
                block, at = block + 1, at + number

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", learns).mapInArrow(
        run, f"block long, ids array<{id_type}>, ends array<long>, learns array<long>, tokens long, taught long, "
             "numbers binary, words binary, occurs binary, held binary")


def count_words(blocks: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket, how often the block's words occur in training texts, and their places among the bucket's words.

    ``known`` counts the distinct training words of the bucket.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, occurs, held in zip(*(c.to_pylist() for c in batch.columns)):
                words, counts = np.cumsum(expand(words, np.uint64), dtype=np.uint64), expand(occurs, np.uint32) - expand(held, np.uint32)
                cuts = np.searchsorted(bucket_of(words, buckets), np.arange(buckets + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    pa.array(used), pa.array([block] * len(used), pa.int64()),
                    pa.array([squeeze(steps(words[cuts[b]:cuts[b + 1]])) for b in used], pa.binary()),
                    pa.array([squeeze(counts[cuts[b]:cuts[b + 1]]) for b in used], pa.binary())], ["bucket", "block", "words", "counts"])

    def answer(table: pa.Table) -> pa.Table:
        words = [np.cumsum(expand(w, np.uint64), dtype=np.uint64) for w in table.column("words").to_pylist()]
        counts = np.concatenate([expand(c, np.uint32) for c in table.column("counts").to_pylist()])
        listed, places = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(places, counts, len(listed)).astype(np.uint64)
        own, places = (np.split(v, np.cumsum([len(w) for w in words])[:-1]) for v in (total[places], places.astype(np.uint64)))
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "known": pa.array([int((total > 0).sum())] * len(words), pa.int64()), "answer": pa.array([squeeze(o) for o in own], pa.binary()),
                         "places": pa.array([squeeze(steps(p)) for p in places], pa.binary())})

    return (blocks.select("block", "words", "occurs", "held").mapInArrow(ask, "bucket long, block long, words binary, counts binary")
            .groupBy("bucket").applyInArrow(answer, "block long, bucket long, known long, answer binary, places binary"))


@dataclass
class Block:
    """One block's tokens and words, with what the bucket tables say of its words."""

    places: np.ndarray  # each token's place among the block's words
    ends: np.ndarray    # where each text's tokens end
    names: np.ndarray   # a number for each word that is the same in all blocks
    counts: np.ndarray  # how often each word occurs in training texts


def opened(block: pa.Table, answers: pa.Table) -> Block:
    order = by_frequency(expand(block.column("occurs")[0].as_py(), np.uint32))
    words = answers.filter(pa.array(answers.column("size").to_numpy() == 1)).sort_by("bucket")
    listed = [np.cumsum(expand(p, np.uint64), dtype=np.uint64) for p in words.column("places").to_pylist()]
    bucket = np.repeat(words.column("bucket").to_numpy().astype(np.uint64), [len(p) for p in listed])
    return Block(order[expand(block.column("numbers")[0].as_py(), np.uint32)], block.column("ends")[0].values.to_numpy(),
                 (bucket << np.uint64(40)) + np.concatenate(listed) + np.uint64(1), in_order(words, np.uint64))


def in_order(answers: pa.Table, kind: type) -> np.ndarray:
    """A block's answers in the order of their buckets."""
    return np.concatenate([expand(a, kind) for a in answers.sort_by("bucket").column("answer").to_pylist()])


@dataclass
class Runs:
    """A block's distinct runs of words, ordered by bucket, then by what stands before the last word."""

    bucket: np.ndarray
    before: np.ndarray  # names the words before the last; odd if their runs are dealt to several buckets
    word: np.ndarray    # the name of the last word
    example: np.ndarray  # a token that ends the run
    own: np.ndarray     # each token's run


def find_runs(block: Block, length: int, buckets: int, per_part: int) -> Runs:
    """Runs of ``length`` words; near a text's beginning they are shorter and start with its mark.

    Runs with the same words before the last one meet in one bucket.  If each of
    these words is so frequent that more than ``per_part`` runs may have them,
    their runs are dealt to several buckets by the last word.
    """
    # The first place stands for the beginning, which occurs as often as the end.
    names = np.append(BEGINNING, block.names)
    most = np.append(block.counts[block.places[block.ends[0] - 1]], block.counts)
    own, words = block.places, len(block.names)
    for _ in range(length - 1):
        before = np.append(0, own[:-1] + 1)
        before[np.append(0, block.ends[:-1])] = 0
        runs, example, own = np.unique(before * words + block.places, return_index=True, return_inverse=True)
        before, word = names[runs // words], runs % words
        limit = most[runs // words]
        names = np.append(BEGINNING, mix(before * STEP + block.names[word]))
        most = np.append(most[0], np.minimum(limit, block.counts[word]))
    word = block.names[word]
    parts = limit // np.uint64(per_part) + np.uint64(1)
    bucket = bucket_of(mix(before * STEP + mix(word) % parts), buckets)
    before = (before << np.uint64(1)) + (parts > 1)
    order = np.lexsort((word, before, bucket))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return Runs(bucket[order], before[order], word[order], example[order], place[own])


def how_often(counts: np.ndarray) -> np.ndarray:
    """How many runs occur never, once, twice and so on; the last number is for all counts above ``TRUSTED`` + 1."""
    return np.bincount(np.minimum(counts, TRUSTED + 2), minlength=TRUSTED + 3)


def discounts(often: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``TRUSTED`` and above, from how many runs occur once, twice and so on."""
    found = np.ones(TRUSTED + 2)
    often = often.astype(float)
    if often[1]:
        top = (TRUSTED + 1) * often[TRUSTED + 1] / often[1]
        for r in range(1, TRUSTED + 1):
            factor = ((r + 1) * often[r + 1] / max(r * often[r], 1) - top) / (1 - top) if top < 1 else 0
            # Where the counts are too few for an estimate, half an occurrence is held back.
            found[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return found


def groups_of(before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values begins, and the group of each value."""
    new = np.append(True, before[1:] != before[:-1])
    return np.flatnonzero(new), np.cumsum(new) - 1


def sums_before(group: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """For each group: the seen words' lower probabilities, how many occur once, twice and so on, and all occurrences of the others."""
    width = TRUSTED + 2
    weights = np.where(counts == 0, 0, np.where(counts > TRUSTED, counts, 1))
    sums = np.bincount(group * width + np.minimum(counts, TRUSTED + 1), weights, (group[-1] + 1) * width).reshape(-1, width)
    sums[:, 0] = np.bincount(group, lower * (counts > 0))
    return sums


def pair_logs(before: np.ndarray, word: np.ndarray, counts: np.ndarray, single: np.ndarray,
              often: np.ndarray | None = None, shared: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """log10 P(word | before) of each distinct pair; ``before`` is sorted and ``single`` holds the probabilities to back off to.

    Seen pairs have a discounted share of the training count of what stands
    before.  The rest, at least one part in that count plus one, goes to all
    other words in proportion to ``single``, so that each distribution adds up
    to one.  Where these pairs are a part of the corpus, ``often`` has the
    numbers of ``how_often`` for all of it, and ``shared`` the sorted values of
    ``before`` whose pairs are elsewhere too, with their whole ``sums_before``.
    """
    first, group = groups_of(before)
    sums = sums_before(group, counts, single)
    if shared is not None and len(shared[0]):
        at = np.minimum(np.searchsorted(shared[0], before[first]), len(shared[0]) - 1)
        sums = np.where((shared[0][at] == before[first])[:, None], shared[1][at], sums)
    kept = discounts(how_often(counts) if often is None else often)
    times = np.append(np.arange(1, TRUSTED + 1), 1)
    total = sums[:, 1:] @ times + 1
    share = kept[np.minimum(counts, TRUSTED + 1)] * counts / total[group]
    # Sums of rounded probabilities can pass one by a hair.
    left = np.maximum(1 - sums[:, 1:] @ (times * kept[1:]) / total, 1e-12) / np.maximum(1 - sums[:, 0], 1e-12)
    return np.log10(np.where(counts > 0, share, left[group] * single))


def score_runs(blocks: DataFrame, answers: DataFrame, length: int, buckets: int, total: int, known: int) -> DataFrame:
    """For each block and bucket, log10 P(last word | words before) of the block's distinct runs of ``length`` words.

    ``answers`` holds those for single words and for runs one word shorter.
    """
    per_part = ENTRIES_PER_BUCKET
    kind = np.uint64 if length == 2 else np.float32

    def ask(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = opened(table, answers)
        runs = find_runs(block, length, buckets, per_part)
        if length == 2:
            lower = block.counts[block.places]
        else:
            shorter = answers.filter(pa.array(answers.column("size").to_numpy() == length - 1))
            lower = in_order(shorter, np.float32)[find_runs(block, length - 1, buckets, per_part).own]
        learns = np.repeat(table.column("learns")[0].values.to_numpy(), np.diff(block.ends, prepend=0))
        counts = np.bincount(runs.own, learns, len(runs.word)).astype(np.uint32)
        cuts = np.searchsorted(runs.bucket, np.arange(buckets + 1))
        used = np.flatnonzero(np.diff(cuts))
        part = lambda values, pack=lambda v: v: pa.array([squeeze(pack(values[cuts[b]:cuts[b + 1]])) for b in used], pa.binary())
        return pa.table({
            "bucket": pa.array(used), "block": pa.array([table.column("block")[0].as_py()] * len(used), pa.int64()),
            "before": part(runs.before, steps), "word": part(runs.word), "counts": part(counts), "lower": part(lower[runs.example])})

    def listed(table: pa.Table, name: str, kind: type) -> np.ndarray:
        return np.concatenate([expand(v, kind) for v in table.column(name).to_pylist()])

    def added_up(table: pa.Table) -> tuple[np.ndarray, ...]:
        """A bucket's distinct runs with their counts and lower probabilities; the order of the blocks' runs, and the run of each."""
        before = np.concatenate([np.cumsum(expand(b, np.uint64), dtype=np.uint64) for b in table.column("before").to_pylist()])
        word = listed(table, "word", np.uint64)
        order = np.lexsort((word, before))
        before, word = before[order], word[order]
        new = np.ones(len(before), bool)
        new[1:] = (before[1:] != before[:-1]) | (word[1:] != word[:-1])
        group = np.cumsum(new) - 1
        counts = np.bincount(group, listed(table, "counts", np.uint32)[order]).astype(np.int64)
        lower = listed(table, "lower", kind)[order][new].astype(float)
        lower = (lower + ADDED) / (total + ADDED * (known + 1)) if length == 2 else 10 ** lower
        return before[new], word[new], counts, lower, order, group

    def count(key: tuple, table: pa.Table) -> pa.Table:
        """Row 0 tells how often runs occur in this bucket; the others have the sums of what is dealt to several buckets."""
        before, _, counts, lower, _, _ = added_up(table)
        rows = [how_often(counts).astype(float)]
        split = before % 2 == 1
        names = before[split]
        if len(names):
            first, group = groups_of(names)
            rows += list(np.pad(sums_before(group, counts[split], lower[split]), ((0, 0), (0, 1))))
            names = names[first]
        return pa.table({"bucket": pa.array([key[0].as_py()] * len(rows), pa.int64()), "before": np.append(np.uint64(0), names).view(np.int64),
                         **{f"n{i}": column for i, column in enumerate(np.array(rows).T)}})

    def answer(table: pa.Table, sums: pa.Table) -> pa.Table:
        before, word, counts, lower, order, group = added_up(table)
        names = sums.column("before").to_numpy().astype(np.int64).view(np.uint64)
        by_name = np.argsort(names)
        values = np.stack([sums.column(f"n{i}").to_numpy() for i in range(TRUSTED + 3)], axis=1)[by_name]
        logs = pair_logs(before, word, counts, lower, values[0], (names[by_name][1:], values[1:, :-1]))
        back = np.empty(len(order), np.float32)
        back[order] = logs[group]
        sizes = np.cumsum([len(expand(c, np.uint32)) for c in table.column("counts").to_pylist()])[:-1]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"),
                         "answer": pa.array([squeeze(b) for b in np.split(back, sizes)], pa.binary())})

    # Both uses read the same shuffled runs: one for sums over several buckets, one for the answers.
    asked = (blocks.groupBy("block").cogroup(answers.groupBy("block"))
             .applyInArrow(ask, "bucket long, block long, before binary, word binary, counts binary, lower binary")
             .repartition("bucket"))
    columns = [f"n{i}" for i in range(TRUSTED + 3)]
    parts = asked.groupBy("bucket").applyInArrow(count, "bucket long, before long, " + ", ".join(f"{c} double" for c in columns))
    # One row for each bucket that a value is dealt to.
    everywhere = Window.partitionBy("before")
    sums = parts.select("bucket", "before", *(F.sum(c).over(everywhere).alias(c) for c in columns))
    return (asked.groupBy("bucket").cogroup(sums.groupBy("bucket"))
            .applyInArrow(answer, "block long, bucket long, answer binary"))


def score_texts(docs: DataFrame, learns, id_col: str = "doc_id", text_col: str = "text", order: int = 2) -> DataFrame:
    """log10 probabilities of whole texts under a model of runs of up to ``order`` words learnt from the rows where ``learns`` holds.

    Tokens are words, A-Z in lower case, and one end; a NULL or empty text is
    its end alone.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (single words, a tenth added to
    each count) and ``score``.  ``order`` is 2 or more; each further word moves
    about three times the size of the compressed texts.
    """
    if order < 2:
        raise ValueError(f"order must be 2 or more, not {order}")
    shared_dir(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    blocks = token_blocks(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), learns.alias("learns")), "learns")
    blocks = blocks.checkpoint()
    size = blocks.agg(F.sum("tokens").alias("tokens"), F.sum("taught").alias("taught")).first()
    if not size["tokens"]:
        return docs.sparkSession.createDataFrame([], schema)
    per_part = ENTRIES_PER_BUCKET
    buckets, total = -(-size["tokens"] // per_part), size["taught"]
    singles = count_words(blocks, buckets).checkpoint()
    known = singles.groupBy("bucket").agg(F.max("known").alias("known")).agg(F.sum("known")).first()[0]
    singles = singles.select("block", "bucket", "answer", "places", F.lit(1).alias("size"))
    answers = singles
    # The same columns each time, so that blocks are shuffled once for all levels.
    texts = blocks.select("block", "ids", "ends", "learns", "numbers", "occurs")
    for length in range(2, order + 1):
        runs = score_runs(texts, answers, length, buckets, total, known)
        answers = singles.union(runs.select("block", "bucket", "answer", F.lit(None).cast("binary"), F.lit(length)))

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = opened(table, answers)
        ends = block.ends
        longest = in_order(answers.filter(pa.array(answers.column("size").to_numpy() == order)), np.float32)
        logs = longest[find_runs(block, order, buckets, per_part).own]
        own = block.counts[block.places]
        texts = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        each = lambda values: np.bincount(texts, values, len(ends))
        single = np.log10((own + ADDED) / (total + ADDED * (known + 1)))
        return pa.table({"doc_id": table.column("ids")[0].values, "n_tokens": pa.array(np.diff(ends, prepend=0)),
                         "n_known": pa.array(each(own > 0).astype(np.int64)), "train_tokens": pa.array([total] * len(ends), pa.int64()),
                         "base_score": pa.array(each(single)), "score": pa.array(each(logs.astype(float)))})

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, schema)


def run_score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from nine tenths of them."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(0))
    scored = score_texts(read_documents(spark, data_dir), fold != 0)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
