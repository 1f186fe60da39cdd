"""Collocations: phrases whose words occur together more often than apart.

Phrases are found in two passes.  First every shard of the corpus is mined
completely for phrases that reach its share of the support; a phrase that is
frequent in the whole corpus is so in at least one shard.  Then all phrases that
some shard found, and that all shards together may hold often enough, are counted
exactly in the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.rows import read_documents, text_or_empty
from tripmart.llm.words import LOWER, STEP, find_words, mix, text_slices
from tripmart.session import shared_dir

# Phrases don't reach across these characters.
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
IN_WORD = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))
# The first pass tells phrases apart by cells: a count may be too high, but never too low.
CELL_BITS, GROUP_BITS = 28, 16
SLICE_BYTES = 1 << 19
# Phrases that a task gathers before it passes them on.
HELD_PHRASES = 8_000_000
HELD_ROWS = 750_000
RANK_PARTS = 64


class Text:
    """The words of a slice of texts, and which of them a phrase may join."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray):
        self.words = find_words(data, offsets, IN_WORD)
        self.data = data
        self.hashes = self.words.hashes()
        owner = self.words.texts()
        self.langs = langs[owner]
        piece = np.cumsum(BREAKS[data])[self.words.starts] + owner
        self.joined = np.append(piece[1:] == piece[:-1], False) if len(piece) else np.empty(0, bool)

    def phrases(self, longest: int, lang_values: np.ndarray, cells: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length: where its phrases begin, and their cells.

        With ``cells``, a bit for each one, only phrases in marked cells are
        returned, and of these only those whose parts one word shorter are too.
        """
        at = np.arange(len(self.hashes))
        shorter = np.ones(len(at) + 1, bool)
        value = lang_values[self.langs]
        for length in range(1, longest + 1):
            value = mix(value * STEP + self.hashes[at + length - 1])
            cell = (value >> np.uint64(64 - CELL_BITS)).astype(np.uint32)
            if cells is not None:
                marked = ((cells[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1) & (shorter[at + 1] | (length == 1))
                at, value, cell = at[marked], value[marked], cell[marked]
                shorter = np.zeros(len(shorter), bool)
                shorter[at] = True
            yield length, at, cell
            more = self.joined[at + length - 1]
            at, value = at[more], value[more]

    def strings(self) -> pa.Array:
        """Each word in lower case."""
        inside = IN_WORD[self.data]
        ends = np.append(0, np.cumsum(self.words.ends - self.words.starts))
        return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(LOWER[self.data[inside]])])


def read_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Text, list[str], np.ndarray]]:
    """Slices of the batches' texts with their languages, and a fixed value for each language."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names = langs.dictionary.to_pylist()
        values = mix(np.array([zlib.crc32(name.encode()) + 1 for name in names], np.uint64))
        index, first = langs.indices.to_numpy(), 0
        for data, offsets in text_slices(batch.column(1), SLICE_BYTES):
            yield Text(data, offsets, index[first:first + len(offsets) - 1]), names, values
            first += len(offsets) - 1


def pack_steps(cells: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted cells as the steps between them, and where each group's steps begin and end.

    A step takes a byte; 255 means 255 cells further without a phrase.  Groups
    begin at the positions ``firsts`` and count from their own first cell.
    """
    steps = np.diff(cells, prepend=cells[:1])
    steps[firsts] = cells[firsts] & ((1 << GROUP_BITS) - 1)
    at = np.cumsum(steps // 255 + 1, dtype=np.int64)
    packed = np.full(at[-1], 255, np.uint8)
    packed[at - 1] = steps % 255
    return packed, np.append(np.append(0, at)[firsts], at[-1])


def unpack_steps(packed: pa.Array) -> np.ndarray:
    """The cells of many groups' steps, each within its group."""
    steps = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    lengths = pc.binary_length(packed).to_numpy(zero_copy_only=False)
    place = np.append(0, np.cumsum(steps, dtype=np.int64))
    before = np.repeat(place[np.cumsum(lengths) - lengths], lengths)
    return (place[1:] - before)[steps != 255]


def frequent_cells(docs: DataFrame, longest: int, support: int, shards: int) -> np.ndarray:
    """Mine every shard; returns a bit for each cell, set if a shard and all together have enough phrases in it.

    A phrase with ``support`` occurrences has at least ``support / shards`` in one
    of the shards.  Only the bits, a fixed number, reach the driver.
    """
    least = -(-support // shards)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number, turn = [], 0, TaskContext.get().partitionId()

        def passed_on() -> pa.RecordBatch:
            cells = np.sort(np.concatenate(held))
            # More equal ones than the support make no difference.
            cells = cells[np.append(np.ones(min(support, len(cells)), bool), cells[support:] != cells[:-support])]
            group = cells >> GROUP_BITS
            firsts = np.append(0, np.flatnonzero(group[1:] != group[:-1]) + 1)
            steps, bounds = pack_steps(cells, firsts)
            packed = pa.Array.from_buffers(pa.binary(), len(firsts), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(steps)])
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(firsts), turn % shards, np.int32)), pa.array(group[firsts].astype(np.int32)), packed],
                ["shard", "cells_from", "cells"])

        for text, _, values in read_texts(batches):
            for _, _, cells in text.phrases(longest, values):
                held.append(cells)
                number += len(cells)
            if number >= HELD_PHRASES:
                yield passed_on()
                held, number, turn = [], 0, turn + 1
        if number:
            yield passed_on()

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros((shards, 1 << GROUP_BITS), np.int64)
        for batch in batches:
            for shard in np.unique(batch.column("shard")):
                own = batch.column("cells").filter(pc.equal(batch.column("shard"), int(shard)))
                times[shard] += np.bincount(unpack_steps(own), minlength=1 << GROUP_BITS)
        bits = np.packbits((times >= least).any(axis=0) & (times.sum(axis=0) >= support), bitorder="little")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([bits.tobytes()], pa.binary())], ["cells_from", "bits"])

    runs = docs.select("lang", "text").mapInArrow(gather, "shard int, cells_from int, cells binary")
    found = np.zeros((1 << (CELL_BITS - GROUP_BITS), 1 << (GROUP_BITS - 3)), np.uint8)
    for row in runs.groupBy("cells_from").applyInArrow(count, "cells_from int, bits binary").toLocalIterator():
        found[row.cells_from] = np.frombuffer(row.bits, np.uint8)
    return found.ravel()


def merged(parts: list[pa.Table]) -> pa.Table:
    """Counts of equal phrases added up."""
    table = pa.concat_tables(parts).group_by(["part", "phrase"], use_threads=False).aggregate([("a", "sum")])
    return table.select(["part", "phrase", "a_sum"]).rename_columns(["part", "phrase", "a"])


def pack_counts(table: pa.Table) -> pa.RecordBatch:
    """One row for each part: its phrases in order, a line each, compressed with their counts."""
    table = table.sort_by([("part", "ascending"), ("phrase", "ascending")]).combine_chunks()
    lines = pc.binary_join_element_wise(table["phrase"], *pa.array(["", "\n"], pa.large_string())).combine_chunks()
    _, ends, data = lines.buffers()
    ends, data = np.frombuffer(ends, np.int64), memoryview(data)
    part, times = table["part"].to_numpy(), table["a"].to_numpy()
    bounds = np.append(np.append(0, np.flatnonzero(part[1:] != part[:-1]) + 1), len(part))
    packed = [zlib.compress(times[i:j].tobytes() + data[ends[i]:ends[j]]) for i, j in zip(bounds[:-1], bounds[1:])]
    return pa.RecordBatch.from_arrays([pa.array(part[bounds[:-1]]), pa.array(np.diff(bounds).astype(np.int32)), pa.array(packed, pa.binary())],
                                      ["part", "phrases", "packed"])


def unpack_counts(batch: pa.RecordBatch) -> pa.Table:
    """The phrases and counts of packed rows."""
    times, lines = [], []
    for number, packed in zip(batch.column("phrases").to_pylist(), batch.column("packed").to_pylist()):
        unpacked = zlib.decompress(packed)
        times.append(unpacked[:8 * number])
        lines.append(unpacked[8 * number:])
    phrases = pc.split_pattern(pa.array([b"".join(lines)[:-1]], pa.large_binary()).cast(pa.large_string()), "\n").flatten()
    part = pa.array(np.full(len(phrases), batch.column("part")[0].as_py(), np.int32))
    return pa.table([part, phrases, pa.array(np.frombuffer(b"".join(times), np.int64))], ["part", "phrase", "a"])


def phrase_counts(docs: DataFrame, longest: int, support: int, shards: int) -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``a``) of all phrases of one to ``longest`` words that reach the support.

    The empty phrase counts all words of a language.  Tasks exchange their counts
    packed, since most phrases recur too seldom within a task to be merged there.
    """
    cells = docs.sparkSession.sparkContext.broadcast(frequent_cells(docs, longest, support, shards))
    space = pa.scalar(" ", pa.large_string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, most = [], 0, HELD_ROWS // 2

        def hold(part: np.ndarray, phrases: pa.Array, times: np.ndarray) -> None:
            held.append(pa.table([pa.array(part.astype(np.int32)), phrases, pa.array(times.astype(np.int64))], ["part", "phrase", "a"]))

        for text, names, values in read_texts(batches):
            # The language is the first word of its phrases, without characters that separate words or lines.
            langs = pa.array([quote(name, safe="") for name in names], pa.large_string())
            hold(np.zeros(len(names)), langs, np.bincount(text.langs, minlength=len(names)))
            if not len(text.langs):
                continue
            words = text.strings()
            known = words.dictionary_encode()
            ids, prefix = known.indices.to_numpy().astype(np.int64), text.langs.astype(np.int64)
            for length, at, cell in text.phrases(longest, values, cells.value):
                # Equal phrases continue equal ones with the same word.
                _, first, prefix[at], times = np.unique(prefix[at] * len(known.dictionary) + ids[at + length - 1],
                                                        return_index=True, return_inverse=True, return_counts=True)
                part, first = cell[first] >> GROUP_BITS, at[first]
                parts = [words.take(pa.array(first + i)) for i in range(length)]
                hold(part, pc.binary_join_element_wise(langs.take(pa.array(text.langs[first])), *parts, space), times)
                rows += len(first)
            if rows >= most:
                held[:] = [merged(held)]
                rows = len(held[0])
                if rows >= HELD_ROWS:
                    yield pack_counts(held.pop())
                    rows = 0
                most = rows + HELD_ROWS // 2
        if held:
            yield pack_counts(merged(held))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows, most = [], 0, HELD_ROWS // 2
        for batch in batches:
            held.append(unpack_counts(batch))
            rows += len(held[-1])
            if rows >= most:
                held = [merged(held)]
                rows = len(held[0])
                most = rows + max(HELD_ROWS // 2, rows)
        table = merged(held)
        # A language alone stands for all its words.
        table = table.filter(pc.or_(pc.greater_equal(table["a"], support), pc.invert(pc.match_substring(table["phrase"], " "))))
        lang = pc.replace_substring_regex(table["phrase"], " .*", "").combine_chunks().dictionary_encode()
        names = pa.array([unquote(name) for name in lang.dictionary.to_pylist()], pa.string())
        phrase = pc.replace_substring_regex(table["phrase"], "^[^ ]* ?", "").cast(pa.string())
        yield from pa.table([names.take(lang.indices), phrase, table["a"]], ["lang", "phrase", "a"]).combine_chunks().to_batches()

    counted = docs.select("lang", "text").mapInArrow(count, "part int, phrases int, packed binary")
    return counted.groupBy("part").applyInArrow(total, "lang string, phrase string, a long")


def collocations(docs: DataFrame, longest: int = 3, support: int = 10, most: int = 2000, covered: int = 50,
                 shards: int = 3) -> DataFrame:
    """The best ``most`` phrases of each language by how strongly their words attract each other.

    Words are separated by spaces and tabs, A-Z count in lower case, and phrases
    of 2 to ``longest`` words don't reach across ``.,;:!?`` or line ends.  A
    phrase with ``a`` occurrences, cut into a first part with ``l`` and a rest
    with ``r``, scores floor(1,000,000 a^2 / (l r)); its lowest-scoring cut
    counts, then the first one.  Left out are phrases with fewer than ``support``
    occurrences, and those within a longer one that has at least ``covered`` of
    100 of their occurrences.  NULL texts are empty; a NULL language counts as
    ``und``.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``; ties go to the more frequent
    phrase, then to the first by its bytes.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    counts = phrase_counts(texts, longest, support, shards).checkpoint()
    cuts = (counts.filter("phrase LIKE '% %'").select("lang", "phrase", "a", F.size(F.split("phrase", " ")).alias("words"))
            .select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumn("first", F.expr("substring_index(phrase, ' ', k)")))
    # Joins move the phrase and its first part; the rest follows from these.
    rest = F.expr("substring(phrase, length(first) + 2)")
    known = counts.filter("phrase != ''")
    exact = {name: F.col(name).cast("decimal(38,0)") for name in ("a", "l", "r")}
    # Both products fit as long as no count passes 10^16.
    scored = (cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"]).withColumn("rest", rest)
              .join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
              .withColumn("above", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"))
              .withColumn("below", exact["l"] * exact["r"]).withColumn("score", F.expr("above div below"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # What a phrase with one more word covers, longer ones cover no more of.
    within = cuts.filter("k = 1").select("lang", rest.alias("phrase"), "a").union(
        cuts.filter("k = words - 1").select("lang", F.col("first").alias("phrase"), "a"))
    longer = within.filter("phrase LIKE '% %'").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = scored.join(longer, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    # A language may hold most phrases: only the best of each hashed part are ranked together.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    part = free.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    ahead = part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= most)
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= most)
    totals = counts.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language of the document table."""
    return collocations(read_documents(spark, data_dir))
