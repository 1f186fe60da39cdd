"""Exact top-k inner products: vectors in descending length, cut off by Cauchy-Schwarz bounds on rotated coordinates.

Queries and vectors meet in blocks.  A first pass over the longest vectors
gives every query a score that its results must reach; the second pass skips
whatever can't reach it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.session import shared_dir
from tripmart.sources.tables import read_table

QUERIES_PER_BLOCK = 2048
VECTORS_PER_BLOCK = 8192
# Products of 64-bit floats are exact up to here.
EXACT = 2.0 ** 52
FOUND = "query_id long, query_row long, vec_id long, vec_row long, score long"


def whole_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Each component as floor(scale * x), with the vector's length; vectors that are NULL or hold NULL, NaN or infinity are left out."""
    number = F.transform(vector_col, lambda x: x.cast("double"))
    usable = F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & ~F.exists(
        "x", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col), number.alias("x")).filter(usable)
    return (whole.select("vec_id", F.transform("x", lambda x: F.floor(x * scale).cast("long")).alias("x"))
            .withColumn("norm", F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, b: a + b.cast("double") * b.cast("double"))))
            .withColumn("row", F.monotonically_increasing_id()))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    if len(lengths) and (lengths == width).all():
        return column.flatten().to_numpy().reshape(-1, width)
    return np.array([row + [0] * (width - len(row)) for row in column.to_pylist()], np.int64).reshape(-1, width)


def rotation(rows: DataFrame, width: int) -> np.ndarray:
    """Orthogonal axes by descending variation, from the vectors' products summed over all rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = _matrix(batch.column(0), width).astype(float)
            length = np.linalg.norm(x, axis=1, keepdims=True)
            x = x / np.where(length > 0, length, 1)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["products"])

    # One matrix of width x width from each task.
    total = np.zeros((width, width))
    for row in rows.select("x").mapInArrow(products, "products binary").toLocalIterator():
        total += np.frombuffer(row.products).reshape(width, width)
    return np.linalg.eigh(total)[1][:, ::-1]


def search_block(queries: pa.Table, vectors: pa.Table, axes: np.ndarray, k: int, lead: int = 16) -> pa.Table:
    """The ``k`` best vectors of one block for every query of another that can still reach its least score."""
    width = len(axes)
    vectors = vectors.sort_by([("norm", "descending"), ("vec_id", "ascending"), ("row", "ascending")])
    q, v = (_matrix(t.column("x").combine_chunks(), width) for t in (queries, vectors))
    q_norm, v_norm = queries.column("norm").to_numpy(), vectors.column("norm").to_numpy()
    q_id, q_row = queries.column("vec_id").to_numpy(), queries.column("row").to_numpy()
    v_id, v_row = vectors.column("vec_id").to_numpy(), vectors.column("row").to_numpy()
    least = queries.column("least").to_numpy().copy()
    q_turned, v_turned = q @ axes, v @ axes
    q_rest, v_rest = (np.linalg.norm(t[:, lead:], axis=1) for t in (q_turned, v_turned))
    exact = float(q_norm.max(initial=0)) * float(v_norm.max(initial=0)) < EXACT
    best: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(q)
    step = 512
    for at in range(0, len(v), step):
        block = slice(at, at + step)
        # Later vectors are no longer than the first one here.
        live = np.flatnonzero(q_norm * v_norm[at] * (1 + 1e-9) + 1e-6 >= least)
        if not len(live):
            break
        bound = q_turned[live, :lead] @ v_turned[block, :lead].T + np.outer(q_rest[live], v_rest[block])
        slack = 1e-6 + 1e-9 * np.outer(q_norm[live], v_norm[block])
        near = (bound + slack >= least[live, None]) & ~((v_id[block] == q_id[live, None]) & (v_row[block] == q_row[live, None]))
        some = near.any(axis=1)
        live, near = live[some], near[some]
        if not len(live):
            continue
        columns = np.flatnonzero(near.any(axis=0))
        if exact:
            scores = np.rint(q[live].astype(float) @ v[block][columns].astype(float).T).astype(np.int64)
        else:
            scores = q[live] @ v[block][columns].T
        for i, query in enumerate(live.tolist()):
            own = near[i, columns]
            places = np.concatenate([best[query][0], columns[own] + at])
            values = np.concatenate([best[query][1], scores[i, own]])
            order = np.lexsort((v_row[places], v_id[places], -values))[:k]
            best[query] = places[order], values[order]
            if len(order) == k:
                least[query] = max(least[query], float(values[order[-1]]))
    owner = np.repeat(np.arange(len(q)), np.array([len(b[0]) for b in best], np.int64))
    places = np.concatenate([b[0] for b in best]) if best else np.empty(0, np.int64)
    values = np.concatenate([b[1] for b in best]) if best else np.empty(0, np.int64)
    return pa.table({"query_id": q_id[owner], "query_row": q_row[owner], "vec_id": v_id[places], "vec_row": v_row[places],
                     "score": values.astype(np.int64)})


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each query, ties to the smaller id."""
    order = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id", "vec_row")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query vector, the ``k`` other vectors with the greatest inner product, exactly.

    ``queries`` are ids, in a column named like ``id_col``.  Components count as
    floor(scale * x); vectors that are NULL or hold NULL or non-finite components
    take no part.  Shorter vectors count as filled up with zeros.  Rows that
    repeat an id are vectors of their own: such a query has results for each of
    its rows, and may find the others.  Ties go to the smaller id.  Scores are
    64-bit integers: the product of the two longest vectors' lengths, after
    scaling, must stay below 2^63.
    """
    shared_dir(vectors.sparkSession)
    rows = whole_vectors(vectors, scale, id_col, vector_col).checkpoint()
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.max(F.size("x")).alias("width")).first()
    if not size["rows"]:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    width, axes = max(1, size["width"]), rotation(rows, max(1, size["width"]))
    asked = rows.join(queries.select(F.col(id_col).cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    blocks = -(-asked.count() // QUERIES_PER_BLOCK)
    parts = -(-size["rows"] // VECTORS_PER_BLOCK)
    asked = asked.withColumn("query_block", F.pmod(F.xxhash64("row"), F.lit(max(1, blocks))).cast("int"))

    def meet(asked: DataFrame, others: DataFrame, parts: int) -> DataFrame:
        """Every block of queries with every part of the vectors."""
        left = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        right = (others.select(*(F.col(c).alias(c) for c in others.columns)).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int"))
                 .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(max(1, blocks) - 1)))))
        names = [f.split()[0] for f in FOUND.split(", ")]
        return left.groupBy("query_block", "part").cogroup(right.groupBy("query_block", "part")).applyInArrow(
            lambda q, v: search_block(q, v, axes[:width], k).select(names), FOUND)

    # The longest vectors first: their k-th best score is one that every query's results must reach.
    longest = rows.orderBy(F.desc("norm"), "row").limit(max(4 * k, 2048))
    first = _best(meet(asked.withColumn("least", F.lit(float("-inf"))), longest, 1), k)
    least = (first.filter(F.col("rank") == k)
             .select(F.col("query_row").alias("row"), F.col("score").cast("double").alias("least")))
    asked = asked.join(least, "row", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    return _best(meet(asked, rows, parts), k).select("query_id", "rank", "vec_id", "score")


def run_search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for each one whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0).select("vec_id"))
