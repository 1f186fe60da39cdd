"""Near-duplicate embeddings by NN-descent: a graph of nearest neighbours, refined until it holds the close pairs.

Each vector keeps a short list of its nearest neighbours.  The lists start from
vectors that fall on the same side of random planes, and improve by comparing
the neighbours of each vector with one another.  An audit against all rows
decides whether longer lists are needed.  What is linked in the end is decided by
exact cosines.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components
from tripmart.session import shared_dir
from tripmart.sources.tables import read_table

# Vectors compared with one another in one step, and vectors whose neighbours one task compares.
LEAF = 1024
PIVOTS = 4096
# Similarities in the lists are rounded to this part; exact ones decide in the end.
STEPS = 10_000
MARGIN = 300
LISTS = "node long, near array<struct<sim:int,other:long>>"


def unit_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of length 1; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def nearest(sims: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` greatest entries of each row but its own, with the other's id: row, similarity, id."""
    np.fill_diagonal(sims, -2)
    k = min(k, len(ids) - 1)
    if k < 1:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64)
    place = np.argpartition(-sims, k - 1, axis=1)[:, :k]
    value = np.rint(np.take_along_axis(sims, place, 1) * STEPS).astype(np.int32)
    row = np.repeat(np.arange(len(ids)), k)
    place, value = place.ravel(), value.ravel()
    if least is not None:
        better = value > least[row]
        row, place, value = row[better], place[better], value[better]
    return row, value, ids[place]


def listed(owners: np.ndarray, values: np.ndarray, others: np.ndarray) -> pa.Table:
    """One list of neighbours for each owner; ``owners`` are sorted."""
    first = np.flatnonzero(np.append(True, owners[1:] != owners[:-1])) if len(owners) else np.empty(0, np.int64)
    near = pa.StructArray.from_arrays([pa.array(values, pa.int32()), pa.array(others, pa.int64())], ["sim", "other"])
    ends = pa.array(np.append(first, len(owners)).astype(np.int32))
    return pa.table({"node": pa.array(owners[first], pa.int64()), "near": pa.ListArray.from_arrays(ends, near)})


def first_lists(nodes: DataFrame, size: int, width: int, k: int, trees: int, seed: int) -> DataFrame:
    """Neighbours among the vectors on the same side of random planes, ``trees`` times.

    Sides that hold too many vectors, such as thousands of near copies, are dealt to several groups.
    """
    depth = max(0, math.ceil(math.log2(max(1, size / LEAF))))
    planes = np.random.default_rng(seed).normal(size=(width, trees * depth))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = (unit_matrix(batch.column(1), width) @ planes > 0).reshape(batch.num_rows, trees, depth)
            leaf = (above * (1 << np.arange(depth))).sum(axis=2) * trees + np.arange(trees)
            ends = pa.array(np.arange(0, leaf.size + 1, trees, np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(leaf.ravel().astype(np.int64)))],
                                             ["node", "code", "leaves"])

    def compare(table: pa.Table) -> pa.Table:
        ids, x = table.column("node").to_numpy(), unit_matrix(table.column("code"), width).astype(np.float32)
        row, value, other = nearest(x @ x.T, ids, k)
        return listed(ids[row], value, other)

    dealt = nodes.select("node", "code").mapInArrow(sides, "node long, code array<tinyint>, leaves array<long>").select(
        "node", "code", F.explode("leaves").alias("leaf"))
    sizes = dealt.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / (2 * LEAF)).alias("groups"))
    own = F.pmod(F.xxhash64("node", "leaf", F.lit(seed)), F.col("groups"))
    return dealt.join(sizes, "leaf").groupBy("leaf", own.alias("own")).applyInArrow(compare, LISTS)


def neighbours_of_neighbours(lists: DataFrame, nodes: DataFrame, width: int, k: int, parts: int) -> DataFrame:
    """Better neighbours for the lists: everything listed with the same vector is compared.

    A vector meets those it lists and those that list it; of the latter, which
    can be any number, a hashed choice.
    """
    pairs = lists.select("node", F.explode("near.other").alias("other"))
    around = (pairs.union(pairs.select("other", "node")).union(nodes.select("node", F.col("node").alias("other")))
              .distinct().toDF("node", "pivot"))
    some = Window.partitionBy("pivot").orderBy(F.xxhash64("node", "pivot"))
    members = around.withColumn("turn", F.row_number().over(some)).filter(F.col("turn") <= 3 * k).drop("turn")
    least = lists.select("node", F.when(F.size("near") >= k, F.array_min("near.sim")).otherwise(-STEPS).alias("least"))
    sent = members.join(nodes.select("node", "code").join(least, "node"), "node")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("pivot")
        pivots, ids, least = (table.column(c).to_numpy() for c in ("pivot", "node", "least"))
        x = unit_matrix(table.column("code"), width).astype(np.float32)
        ends = np.flatnonzero(np.append(pivots[1:] != pivots[:-1], True)) + 1
        found = []
        for a, b in zip(np.append(0, ends[:-1]), ends):
            row, value, other = nearest(x[a:b] @ x[a:b].T, ids[a:b], 2, least[a:b])
            found.append(np.stack([ids[a:b][row], value, other]))
        owner, value, other = np.unique(np.concatenate(found, axis=1), axis=1)
        return listed(owner, value, other)

    return sent.groupBy(F.pmod(F.xxhash64("pivot"), F.lit(parts))).applyInArrow(compare, LISTS)


def merged_lists(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all that were found for a vector."""
    near = F.array_distinct(F.flatten(F.collect_list("near")))
    return found.groupBy("node").agg(F.slice(F.sort_array(near, asc=False), 1, k).alias("near"))


def product(a: str | Column, b: str | Column) -> Column:
    """Inner product in double precision; a shorter vector counts as filled up with zeros."""
    def times(x: Column, y: Column) -> Column:
        return F.coalesce(x.cast("double") * y.cast("double"), F.lit(0.0))
    return F.aggregate(F.zip_with(a, b, times), F.lit(0.0), lambda total, value: total + value)


def exact_links(lists: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Listed pairs whose exact cosine reaches the threshold, as ``a`` and ``b``."""
    close = F.filter("near", lambda n: n["sim"] >= int(threshold * STEPS) - MARGIN)
    pairs = lists.select("node", F.explode(close["other"]).alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    left, right = (nodes.select(F.col("node").alias(c), F.col("x").alias(f"x{c}"), F.col("norm").alias(f"n{c}")) for c in "ab")
    return (pairs.join(left, "a").join(right, "b")
            .filter(product("xa", "xb") / (F.col("na") * F.col("nb")) >= threshold).select("a", "b"))


def audited_recall(nodes: DataFrame, groups: DataFrame, width: int, threshold: float, sample: int) -> float:
    """The share of links of ``sample`` vectors to all others that lie within one group."""
    placed = nodes.join(groups, "node", "left").select("node", "x", F.coalesce("root", "node").alias("root"))
    chosen = placed.orderBy(F.xxhash64("node")).limit(sample).toArrow()
    x, ids, roots = unit_matrix(chosen.column("x"), width), chosen.column("node").to_numpy(), chosen.column("root").to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = (x @ unit_matrix(batch.column(1), width).T >= threshold) & (ids[:, None] != batch.column(0).to_numpy())
            found = near & (roots[:, None] == batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([int(near.sum())]), pa.array([int(found.sum())])], ["links", "found"])

    total = placed.mapInArrow(count, "links long, found long").agg(F.sum("links").alias("links"), F.sum("found").alias("found")).first()
    return total["found"] / total["links"] if total["links"] else 1.0


def count_links(members: DataFrame, width: int, threshold: float) -> DataFrame:
    """How many rows each vector links with in its group (``root``), copies and itself included.

    This completes lists that are too short for all links of a vector.  Vectors
    within half the threshold's angle of one member link with each other, so
    they are only counted; the others are compared with the whole group in blocks.
    """
    half = math.cos(math.acos(threshold) / 2) + 1e-9
    heads = members.groupBy("root").agg(F.min_by(F.struct("x", "norm"), "node").alias("head"))
    placed = members.join(heads, "root").withColumn(
        "inner", product("x", "head.x") / (F.col("norm") * F.col("head.norm")) >= half).drop("head").checkpoint()
    sizes = placed.groupBy("root").agg(F.sum(F.when(F.col("inner"), F.col("copies")).otherwise(0)).alias("together"),
                                       F.ceil(F.count(F.lit(1)) / LEAF).alias("blocks"),
                                       F.ceil(F.count(F.when(~F.col("inner"), 1)) / LEAF).alias("outer_blocks"))
    dealt, start = placed.join(sizes, "root"), F.lit(0).cast("long")
    outer = dealt.filter("NOT inner").select("root", "node", "x", "copies", F.pmod(F.xxhash64("node"), "outer_blocks").alias("i"),
                                             F.explode(F.sequence(start, F.col("blocks") - 1)).alias("j"))
    whole = dealt.filter("outer_blocks > 0").select(*(F.col(c).alias(c) for c in ("root", "node", "x", "copies", "inner")), F.pmod(F.xxhash64("node"), "blocks").alias("j"),
                                                    F.explode(F.sequence(start, F.col("outer_blocks") - 1)).alias("i"))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        near = unit_matrix(some.column("x"), width) @ unit_matrix(others.column("x"), width).T >= threshold
        near |= some.column("node").to_numpy()[:, None] == others.column("node").to_numpy()
        inner = others.column("inner").to_numpy(zero_copy_only=False)
        return pa.table({"node": np.concatenate([some.column("node").to_numpy(), others.column("node").to_numpy()[inner]]),
                         "links": np.concatenate([near @ others.column("copies").to_numpy(), some.column("copies").to_numpy() @ near[:, inner]])})

    compared = outer.groupBy("root", "i", "j").cogroup(whole.groupBy("root", "i", "j")).applyInArrow(
        lambda a, b: compare(a, b) if len(a) and len(b) else pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64())}),
        "node long, links long")
    together = dealt.filter("inner").select("node", F.col("together").alias("links"))
    return together.union(compared).groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                    k: int = 6, trees: int = 4, rounds: int = 2, target: float = 0.98, sample: int = 1000) -> DataFrame:
    """Groups of vectors connected by links, the pairs with a cosine of at least ``threshold``.

    No pair below the threshold links.  Links are found with high, not full
    certainty: an audit compares ``sample`` vectors with all rows, and while
    fewer than ``target`` of their links are found, lists of twice the length are
    built.  Vectors that are NULL, zero or hold NULL or non-finite components link
    with nothing; equal vectors always link, and rows that repeat an id are
    vectors of their own.  Returns ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id of the group) and ``kept``
    (whether that is the row's own).
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    bad = F.exists(vector_col, lambda v: v.isNull() | F.isnan(v.cast("double")) | (F.abs(v.cast("double")) == float("inf")))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(~bad, F.col(vector_col)).alias("x"))
    rows = rows.withColumn("norm", F.sqrt(product("x", "x"))).select(
        "vec_id", F.when((F.col("norm") > 0) & (F.col("norm") < float("inf")), F.col("x")).alias("x"), "norm").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # Equal vectors are one node; a code of one byte for each component is enough to find neighbours.
    top = F.array_max(F.transform("x", F.abs)).cast("double")
    nodes = (rows.filter("x IS NOT NULL").groupBy("x").agg(F.min("row").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("norm").alias("norm"))
             .withColumn("code", F.transform("x", lambda v: F.rint(v.cast("double") / top * 127).cast("tinyint"))).checkpoint())
    shape = nodes.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    size, width = shape[0], shape[1] or 1
    parts = -(-size // PIVOTS) or 1
    lists, recall, seed = None, 0.0, 0
    while recall < target and k <= LEAF:
        found = first_lists(nodes, size, width, k, trees, seed)
        lists = merged_lists(found if lists is None else found.union(lists), k).checkpoint()
        for _ in range(rounds):
            lists = merged_lists(neighbours_of_neighbours(lists, nodes, width, k, parts).union(lists), k).checkpoint()
        groups = connected_components(exact_links(lists, nodes, threshold)).checkpoint()
        recall = audited_recall(nodes, groups, width, threshold, sample)
        k, seed = 2 * k, seed + 1
    if recall < target:
        warnings.warn(f"only {recall:.3f} of the audited links were found")
    members = nodes.join(groups, "node")
    links = count_links(members.select("node", "root", "x", "norm", "copies"), width, threshold)
    placed = nodes.select("x", "node", "copies").join(groups, "node", "left").join(links, "node", "left").select(
        "x", F.coalesce("root", "node").alias("root"), (F.coalesce("links", "copies") - 1).alias("n_links"))
    # Vectors that can't link are groups of their own.
    joined = rows.join(placed, "x", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("root"))
    least = joined.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return joined.join(least, "root").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def run_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
