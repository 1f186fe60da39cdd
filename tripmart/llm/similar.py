"""Near duplicates by Jaccard similarity of word shingles, exactly.

Documents are compared only if they share a key, and two kinds of keys lose no
similar pair.  Two similar sets share at least one of their rarest shingles;
passages that many documents repeat are never among the rarest ones of a document
that has enough text of its own.  And if shingles are dealt to more groups than
two similar sets can differ in, at least one group is the same in both; this
needs no counts over the corpus, which are costly when most shingles recur.

Within a cluster of candidates, shingles are counted by coordinate: the smaller
of the two counts on every coordinate, summed, bounds the overlap of a pair; what
survives is verified on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.llm.rows import ROW_KEY, read_documents, with_row_key
from tripmart.llm.words import find_words, mix, shingle_hashes, text_slices
from tripmart.session import shared_dir

# Coordinates of the count vectors that bound the overlap of two sets.
COORDINATES = 64
# Largest block of documents compared at once, by documents and by shingles.
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 400_000
# Shingles whose frequencies are counted in one task, about.
PART_SHINGLES = 2_000_000


def text_shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text of a slice, and where each text's begin."""
    hashes, owners = shingle_hashes(find_words(data, offsets), size)
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(len(offsets)))


@lru_cache
def levels(percent: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of set sizes: the least size of each, how many groups its sets have, and how many empty ones are expected.

    Sets of one class that are similar enough differ in fewer shingles than there are groups.
    """
    firsts = [1]
    while firsts[-1] <= most:
        firsts.append(max(firsts[-1] + 1, firsts[-1] * 3 // 2))
    first = np.array(firsts)
    differ = 2 * (first[1:] - 1) * (100 - percent) // (100 + percent)
    spare = 1 + differ // 64
    return first[:-1], np.where(differ > 0, differ + 1 + spare, 0), spare


def _sums(values: np.ndarray, at: np.ndarray, number: int) -> np.ndarray:
    """Sums of 64-bit values by place, in two exact halves."""
    low = np.bincount(at, (values & np.uint64(0xFFFFFFFF)).astype(float), number).astype(np.uint64)
    return low + (np.bincount(at, (values >> np.uint64(32)).astype(float), number).astype(np.uint64) << np.uint64(32))


def group_keys(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which similar but different sets share at least one, and the set that each belongs to."""
    sizes = np.diff(offsets)
    first, groups, spare = levels(percent, int(sizes.max(initial=1)) * 100 // percent + 1)
    own = np.searchsorted(first, sizes, "right") - 1
    keys, owners = [], []
    # A set also joins every larger class that a similar set can be in.
    reach = np.searchsorted(first, 100 * sizes // percent, "right") - 1
    for further in range(int((reach - own).max(initial=0)) + 1):
        level = own + further
        sets = np.flatnonzero((sizes > 0) & (level <= reach))
        sets = sets[groups[level[sets]] > 0]
        if not len(sets):
            continue
        number = groups[level[sets]]
        begin = np.concatenate([[0], np.cumsum(number)])
        repeat = np.repeat(np.arange(len(sets)), sizes[sets])
        places = np.arange(len(repeat)) - np.repeat(np.cumsum(sizes[sets]) - sizes[sets], sizes[sets]) + offsets[sets][repeat]
        values = mix(hashes[places] + level[sets][repeat].astype(np.uint64))
        group = begin[repeat] + (values % number[repeat].astype(np.uint64)).astype(np.int64)
        sums = _sums(values, group, begin[-1])
        owner = np.repeat(np.arange(len(sets)), number)
        empty = np.bincount(group, minlength=begin[-1]) == 0
        # Empty groups count only for sets with so many that they might share no other.
        many = np.bincount(owner, empty, len(sets)) > spare[level[sets]]
        use = ~empty | many[owner]
        place = np.arange(begin[-1]) - begin[owner]
        name = (level[sets][owner] * 1_000_003 + place).astype(np.uint64)
        keys.append(mix(sums[use] ^ mix(name[use] + np.uint64(1))))
        owners.append(sets[owner[use]])
    return (np.concatenate(keys), np.concatenate(owners)) if keys else (np.empty(0, np.uint64), np.empty(0, np.int64))


def shingle_sets(docs: DataFrame, size: int, percent: int | None = None) -> DataFrame:
    """For each row of ``doc_id``, ``text`` and ``ROW_KEY``: its number of shingles and an id that equal sets share.

    With ``percent``, also the ``keys`` of its groups of shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, ids, keys = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [pa.array([], pa.list_(pa.int64()))]
            for data, offsets in text_slices(batch.column(1)):
                hashes, begin = text_shingles(data, offsets, size)
                number = np.diff(begin)
                whole = _sums(mix(hashes ^ np.uint64(77)), np.repeat(np.arange(len(number)), number), len(number))
                counts.append(number)
                ids.append(mix(whole + number.astype(np.uint64)).view(np.int64))
                if percent is not None:
                    found, owners = group_keys(hashes, begin, percent)
                    order = np.argsort(owners, kind="stable")
                    ends = np.searchsorted(owners[order], np.arange(len(number) + 1))
                    keys.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found[order].view(np.int64))))
            columns = [batch.column(0), *batch.columns[2:], pa.array(np.concatenate(counts)), pa.array(np.concatenate(ids))]
            names = ["doc_id", *ROW_KEY, "n_shingles", "set_id"]
            if percent is not None:
                columns.append(pa.concat_arrays(keys))
                names.append("keys")
            yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {ROW_KEY[0]} long, {ROW_KEY[1]} long, n_shingles long, set_id long"
    return docs.select("doc_id", "text", *ROW_KEY).mapInArrow(run, schema if percent is None else f"{schema}, keys array<long>")


def repeated_shingles(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """Every shingle that more than one document has, for each of them: ``ROW_KEY``, ``key`` and ``times``.

    Shingles are dealt to ``parts`` by hash.  They travel in runs, four bytes for
    the rest of the hash and two for the row's place in its block of 65,536 rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, places = (batch.column(i).to_numpy() for i in (1, 2))
            at = 0
            for data, offsets in text_slices(batch.column(0)):
                hashes, begin = text_shingles(data, offsets, size)
                rows = at + np.repeat(np.arange(len(begin) - 1), np.diff(begin))
                at += len(begin) - 1
                if not len(hashes):
                    continue
                part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
                order = np.lexsort((rows, places[rows] >> 16, files[rows], part))
                part, rows, hashes = part[order], rows[order], hashes[order]
                new = np.flatnonzero(np.diff(part) | np.diff(places[rows] >> 16) | (np.diff(files[rows]) != 0)) + 1
                first, ends = np.append(0, new), np.append(new, len(part))

                def packed(values: np.ndarray) -> pa.Array:
                    bounds = (np.append(0, ends) * values.itemsize).astype(np.int32)
                    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(values)])

                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[first]), pa.array(files[rows[first]]), pa.array(places[rows[first]] >> 16),
                     packed((places[rows] & 0xFFFF).astype(np.uint16)), packed(hashes.astype(np.uint32))],
                    ["part", "file", "block", "places", "hashes"])

    def count(key: tuple, runs: pa.Table) -> pa.Table:
        held = [np.frombuffer(h, np.uint32) for h in runs.column("hashes").to_pylist()]
        owner = np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for h in held])
        hashes = np.concatenate(held)
        places = np.frombuffer(b"".join(runs.column("places").to_pylist()), np.uint16)
        order = np.argsort(hashes)
        ordered = hashes[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        times = np.diff(np.append(first, len(ordered)))
        often = np.repeat(times > 1, times)
        order, owner = order[often], owner[order[often]]
        return pa.table({
            ROW_KEY[0]: runs.column("file").to_numpy()[owner],
            ROW_KEY[1]: (runs.column("block").to_numpy()[owner] << 16) + places[order],
            "key": hashes[order].astype(np.int64) + (key[0].as_py() << 32),
            "times": np.repeat(times[times > 1], times[times > 1])})

    runs = docs.select("text", *ROW_KEY).mapInArrow(run, "part long, file long, block long, places binary, hashes binary")
    return runs.groupBy("part").applyInArrow(count, f"{ROW_KEY[0]} long, {ROW_KEY[1]} long, key long, times long")


def rare_keys(repeated: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keys (``set_id``, ``key``) of which similar but different sets share at least one.

    A set may lack ``100 - percent`` of 100 of its shingles in a similar one, so
    one more than that, the rarest first, must hold a common one.  Shingles that
    no other document has come first and need no key.
    """
    missing = F.expr(f"n_shingles - ceil({percent} * n_shingles / 100) + 1")
    listed = repeated.groupBy(*ROW_KEY).agg(F.collect_list(F.struct("times", "key")).alias("keys"))
    left = (missing - F.col("n_shingles") + F.size("keys")).cast("int")
    return (listed.join(sets.select("set_id", "n_shingles", *ROW_KEY), ROW_KEY).filter(left > 0)
            .select("set_id", F.explode(F.slice(F.array_sort("keys"), F.lit(1), left)).alias("rare"))
            .select("set_id", "rare.key").distinct())


def candidate_pairs(keys: DataFrame) -> DataFrame:
    """Each set with the smallest set id that shares a key with it."""
    shared = keys.groupBy("key").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).filter("b < last")
    return keys.join(shared, "key").filter("set_id != b").select(F.col("set_id").alias("a"), "b").distinct()


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets among those given: every pair is bounded or counted, spanning ones are returned."""
    sizes = np.array([len(s) for s in sets])
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    # Points: how many shingles of a set fall on each coordinate.
    points = np.bincount(owners * COORDINATES + (values % np.uint64(COORDINATES)).astype(np.int64),
                         minlength=len(sets) * COORDINATES).reshape(-1, COORDINATES).astype(np.int32)
    near = np.zeros((len(sets), len(sets)), bool)
    for i in range(len(sets)):
        bound = np.minimum(points[i], points[i + 1:]).sum(axis=1)
        near[i, i + 1:] = 100 * bound >= percent * (sizes[i] + sizes[i + 1:] - bound)
    alive = np.flatnonzero(near.any(axis=0) | near.any(axis=1))
    if not len(alive):
        return []
    keep = np.isin(owners, alive)
    _, column, times = np.unique(values[keep], return_inverse=True, return_counts=True)
    row = np.searchsorted(alive, owners[keep])
    often = times[column] > 1
    column = np.cumsum(times > 1)[column[often]] - 1
    row = row[often]
    common = np.zeros((len(alive), len(alive)))
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        part = slice(*np.searchsorted(column, [at, at + 4096]))
        held = np.zeros((len(alive), 4096), np.float32)
        held[row[part], column[part] - at] = 1
        common += held @ held.T
    union = sizes[alive][:, None] + sizes[alive] - common
    linked = near[np.ix_(alive, alive)] & (100 * common >= percent * union)
    above = list(range(len(alive)))

    def top(x: int) -> int:
        while above[x] != x:
            above[x] = above[above[x]]
            x = above[x]
        return x

    found = []
    for a, b in np.argwhere(linked).tolist():
        if top(a) != top(b):
            above[top(b)] = top(a)
            found.append((int(alive[a]), int(alive[b])))
    return found


def verified_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between similar sets, from one text per set: ``set_id``, ``text``, ``n_shingles`` and the ``cluster`` to compare it in.

    Large clusters are dealt to blocks, and every pair of blocks is compared in a task of its own.
    """
    shape = texts.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = (texts.join(shape, "cluster").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "text"))

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        sets = []
        for data, offsets in text_slices(table.column("text").combine_chunks()):
            hashes, begin = text_shingles(data, offsets, size)
            sets += [hashes[a:b] for a, b in zip(begin[:-1], begin[1:])]
        pairs = similar_pairs(sets, percent)
        return pa.table({"a": pa.array([int(ids[a]) for a, _ in pairs], pa.int64()),
                         "b": pa.array([int(ids[b]) for _, b in pairs], pa.int64())})

    return dealt.groupBy("cluster", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 80, keys: str = "rarest") -> DataFrame:
    """Groups of documents connected by links between similar ones.

    A document's set holds its distinct shingles of ``size`` words, A-Z in lower
    case; a shorter one has its whole sequence as its only shingle.  Documents
    link if their sets share at least ``percent`` of 100 parts of their union.
    Those without words, NULL texts included, link with nothing.  ``keys`` says
    how candidates are found and changes the cost, never the result: ``rarest``
    shingles suit texts that share long passages, equal ``groups`` suit short
    shingles, most of which recur by chance.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of the group),
    ``kept`` (true for exactly one row of each group, one with the smallest id;
    NULL ids last) and ``ROW_KEY``.
    """
    shared_dir(docs.sparkSession)
    keyed = (docs if set(ROW_KEY) <= set(docs.columns) else with_row_key(docs)).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *ROW_KEY)
    if keys == "groups":
        sets = shingle_sets(keyed, size, percent).checkpoint()
        shared = sets.select("set_id", F.explode("keys").alias("key"))
    elif keys == "rarest":
        sets = shingle_sets(keyed, size).checkpoint()
        parts = (sets.agg(F.sum("n_shingles")).first()[0] or 0) // PART_SHINGLES + 1
        shared = rare_keys(repeated_shingles(keyed, size, parts), sets, percent).checkpoint()
    else:
        raise ValueError(f"keys must be 'rarest' or 'groups', not {keys!r}")
    clusters = connected_components(candidate_pairs(shared)).checkpoint()
    # One row stands for all that have the same set.
    one = sets.filter("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min(F.struct(*ROW_KEY)).alias("row"))
    chosen = one.join(clusters, one.set_id == clusters.node).select(
        "set_id", "n_shingles", F.col("root").alias("cluster"), *(F.col(f"row.{c}").alias(c) for c in ROW_KEY))
    links = verified_links(keyed.select("text", *ROW_KEY).join(chosen, ROW_KEY), size, percent)
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)
    # Texts without words are groups of their own.
    alone = sets.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("kept"), *ROW_KEY)
    grouped = (sets.filter("n_shingles > 0").select("doc_id", "n_shingles", "set_id", *ROW_KEY).join(roots, "set_id", "left")
               .withColumn("root", F.coalesce("root", "set_id")).drop("set_id"))
    firsts = grouped.groupBy("root").agg(F.min(first).alias("first"))
    return grouped.join(firsts, "root").select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"),
        ((F.col(ROW_KEY[0]) == F.col(f"first.{ROW_KEY[0]}")) & (F.col(ROW_KEY[1]) == F.col(f"first.{ROW_KEY[1]}"))).alias("kept"),
        *ROW_KEY).union(alone)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates(read_documents(spark, data_dir), size=3, percent=90, keys="groups").select("doc_id", "n_shingles", "component_id")
