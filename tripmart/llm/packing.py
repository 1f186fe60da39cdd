"""Packing documents into token sequences: dominance reduction, then best fit.

Only the number of pieces of each length matters for the plan, and there are at
most as many lengths as a sequence has tokens.  So the plan is made from a small
histogram, as patterns of lengths with a number of repeats, and every piece then
finds its own place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import bisect
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.rows import read_documents
from tripmart.llm.tokens import ByteEncoder
from tripmart.session import shared_dir

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long, task int, rank long"


def cut(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones at its end, a shorter one first."""
    first = tokens % capacity or capacity
    return [(0, min(first, tokens))] + [(s, capacity) for s in range(first, tokens, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document as pieces of at most ``capacity`` tokens, ranked within its task and length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = ByteEncoder.shared(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows: list[tuple] = []
            owners = []
            for at, text in enumerate(batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    rows.append((piece, start, length, crc, task, int(seen[length])))
                    owners.append(at)
                    seen[length] += 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    return docs.select(id_col, text_col).mapInArrow(run, PIECES.format(id=docs.schema[id_col].dataType.simpleString()))


Pattern = tuple[tuple[int, ...], int]


class _Stock:
    """Pieces left, by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.lengths = sorted(self.counts)

    def largest(self, most: int) -> int | None:
        """The greatest length left that is at most ``most``."""
        at = bisect.bisect_right(self.lengths, most)
        return self.lengths[at - 1] if at else None

    def take(self, pattern: tuple[int, ...], times: int) -> Pattern:
        for length in pattern:
            self.counts[length] -= times
        for length in set(pattern):
            if not self.counts[length]:
                del self.counts[length]
                self.lengths.remove(length)
        return pattern, times

    def repeats(self, pattern: tuple[int, ...]) -> int:
        return min(self.counts[length] // pattern.count(length) for length in set(pattern))


def reduce_by_dominance(stock: _Stock, capacity: int) -> list[Pattern]:
    """Fix the sequences that are at least as good as any other way to place their longest piece.

    From the longest piece down: alone, if nothing fits beside it; with the
    longest piece that fits, if that fills the sequence or if no two pieces fit
    there together.  Any packing can swap pieces to hold such a sequence without
    needing more of them.
    """
    fixed: list[Pattern] = []
    for longest in reversed(stock.lengths.copy()):
        while longest in stock.counts:
            room = capacity - longest
            partner = stock.largest(room)
            if partner == longest and stock.counts[longest] == 1:
                below = bisect.bisect_left(stock.lengths, longest)
                partner = stock.lengths[below - 1] if below else None
            if partner is None:
                fixed.append(stock.take((longest,), stock.counts[longest]))
                continue
            smallest = stock.lengths[0]
            second = smallest if stock.counts[smallest] > 1 or len(stock.lengths) < 2 else stock.lengths[1]
            if partner == room or smallest + second > room:
                pattern = (longest, partner)
                fixed.append(stock.take(pattern, max(1, stock.repeats(pattern))))
                continue
            break
    return fixed


def _fullest_pair(lengths: np.ndarray, counts: np.ndarray, room: int) -> tuple[int, ...]:
    """The one or two pieces that together leave the least of the room."""
    firsts = np.flatnonzero(lengths <= room)
    seconds = np.searchsorted(lengths, room - lengths[firsts], "right") - 1
    # A piece can't be paired with itself; then the next shorter one is its partner.
    seconds -= (seconds == firsts) & (counts[firsts] < 2)
    filled = lengths[firsts] + np.where(seconds >= 0, lengths[np.maximum(seconds, 0)], 0)
    best = int(np.argmax(filled))
    return (int(firsts[best]), int(seconds[best]))[:1 + (seconds[best] >= 0)]


def best_fit(stock: _Stock, capacity: int) -> list[Pattern]:
    """Fill sequences one after the other, each from the longest piece left, always with the pieces that leave the least room."""
    packed: list[Pattern] = []
    while stock.lengths:
        lengths = np.array(stock.lengths)
        counts = np.array([stock.counts[length] for length in stock.lengths])
        pattern, room, chosen = [], capacity, (len(lengths) - 1,)
        while chosen:
            for piece in chosen:
                counts[piece] -= 1
                pattern.append(int(lengths[piece]))
                room -= pattern[-1]
            lengths, counts = lengths[counts > 0], counts[counts > 0]
            chosen = _fullest_pair(lengths, counts, room) if len(lengths) and lengths[0] <= room else ()
        packed.append(stock.take(tuple(pattern), stock.repeats(tuple(pattern))))
    return packed


@dataclass
class Plan:
    """Where the pieces of each length go: for a slot, the ranks from which it applies, its pattern's first sequence and offset."""

    keys: np.ndarray       # length * 2**44 + first rank, ascending
    sequences: np.ndarray
    offsets: np.ndarray

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = np.searchsorted(self.keys, (length << 44) + rank, "right") - 1
        return self.sequences[slot] + (length << 44) + rank - self.keys[slot], self.offsets[slot]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Plan all pieces: ``counts`` holds how many there are of each length."""
    stock = _Stock(counts)
    used = dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    for pattern, times in reduce_by_dominance(stock, capacity) + best_fit(stock, capacity):
        offset = 0
        for length in pattern:
            slots.append(((length << 44) + used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return Plan(*(np.array(c, np.int64) for c in (zip(*sorted(slots)) if slots else ((), (), ()))))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level BPE vocabulary.  A document is its
    token ids and ``end_id``; a NULL or empty text is ``end_id`` alone.  Only
    documents longer than a sequence are cut.  Returns one row per piece.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col).checkpoint()
    # Ranks run on from task to task: a piece's rank is its own plus what earlier tasks hold of its length.
    tasks = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces"))
    before = F.sum("pieces").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    first = tasks.select("task", "length", F.coalesce(before, F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    ranked = pieces.join(first, ["task", "length"])
    order = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = plan.place(length, rank)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in order), pa.array(sequence), pa.array(offset)], [*order, "sequence_id", "offset"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return ranked.select(*order, (F.col("rank") + F.col("earlier")).alias("rank")).mapInArrow(
        run, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens; vocabularies are looked up in ``TOKENIZER_DIR`` unless a folder is given."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"))
