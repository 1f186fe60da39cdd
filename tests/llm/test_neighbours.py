import math

import numpy as np
from pyspark.sql import functions as F

from tripmart.llm.neighbours import run_search_embeddings, top_inner_products

VECTORS = "vec_id bigint, embedding array<float>, label int"


def brute(rows, queries, k):
    good = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max((len(v) for _, v in good), default=0)
    whole = np.array([v + [0] * (width - len(v)) for _, v in good], dtype=object).reshape(-1, width)
    out = []
    for q, (i, _) in enumerate(good):
        if i in queries:
            scores = [(-sum(whole[q] * whole[c]), j, c) for c, (j, _) in enumerate(good) if c != q]
            out += [(i, rank, j, -s) for rank, (s, j, _) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def found(result):
    return sorted(tuple(r) for r in result.collect())


def test_whole_table(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()]
    assert found(run_search_embeddings(spark, sf_small)) == brute(rows, {i for i, _ in rows if i % 20 == 0}, 20)


def test_odd_rows_and_ties(spark):
    rows = [(1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, []), (7, [0.0, 0.0]),
            (8, [-1.5]), (9, [1e15, -1e15]), (1, [0.25, 2.0]), (None, [1.0, 1.0]), (10, [float("inf"), 0.0])]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], VECTORS.replace("float", "double"))
    queries = spark.createDataFrame([(1,), (3,), (6,), (7,), (99,)], "vec_id long")
    assert found(top_inner_products(vectors.filter("vec_id != 9"), queries, k=3)) == brute([r for r in rows if r[0] != 9], {1, 6, 7}, 3)
    assert top_inner_products(vectors.filter(F.lit(False)), queries).count() == 0
    assert top_inner_products(vectors, queries.filter(F.lit(False))).count() == 0
