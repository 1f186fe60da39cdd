import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import DOCS, ODD, documents, invented_text
from tripmart.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"
    return sha(*(field(v) for v in row))


def tree(leaves, fan_out):
    """The root of a list of digests, and for each of them the siblings on its way up."""
    proofs, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        parents, above = [], []
        for at in range(0, len(leaves), fan_out):
            run = leaves[at:at + fan_out]
            for slot in range(len(run)):
                for i in owners[at + slot]:
                    proofs[i] += run[:slot] + run[slot + 1:]
            parents.append(sha(*run))
            above.append([i for own in owners[at:at + fan_out] for i in own])
        leaves, owners = parents, above
    return leaves[0], proofs


def brute(rows, fan_out):
    """(doc_id, leaf, subroot, root, proof) of every (doc_id, source, lang, n_chars, text)."""
    langs = sorted({r[2] for r in rows}, key=lambda l: (l is not None, (l or "").encode()))
    found, subroots = [], []
    for lang in langs:
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        root, proofs = tree([leaf(r) for r in own], fan_out)
        subroots.append(root)
        found.append([(r[0], leaf(r), root, p) for r, p in zip(own, proofs)])
    root, tops = tree(subroots, fan_out)
    return sorted((str(i), l, s, root, sha(*p, *top)) for own, top in zip(found, tops) for i, l, s, p in own)


def invented_rows(seed, rows):
    rng = random.Random(seed)
    langs = [None, "", "de", "en", "en", "en", "é", "z"] + [f"l{i}" for i in range(9)]
    return [(rng.choice([None, i, i, i, i // 2]), rng.choice([None, "web"]), rng.choice(langs), rng.choice([None, 3]),
             rng.choice([None, "", invented_text(rng, 5), invented_text(rng, 3)])) for i in range(rows)]


@pytest.mark.parametrize("fan_out, rows", [(8, 300), (2, 20), (8, 1)])
def test_against_brute_force(spark, fan_out, rows):
    table = invented_rows(fan_out, rows)
    table += table[:rows // 3]  # repeated rows
    docs = spark.createDataFrame(table, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    got = merkle.verify_received(docs, {}, fan_out).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in got) == brute(table, fan_out)
    assert all(r.verified and r.folded_root == r.root for r in got)


def test_changed_rows_fail(spark):
    docs = documents(spark, [(i, f"Text {i}") for i in range(100)]).withColumn(
        "arrived", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    got = merkle.verify_received(docs, {"text": "arrived"}).collect()
    assert {r.doc_id for r in got if not r.verified} == set(range(0, 100, 7))


def test_odd_rows_empty_table_and_clashing_columns(spark):
    clash = documents(spark, ODD).selectExpr("*", "1 AS tree", "2 AS place", "3 AS digest", "4 AS size", "5 AS path")
    got = merkle.dataset_manifest(clash).collect()
    assert len(got) == len(ODD) and len({r.root for r in got}) == 1
    assert merkle.dataset_manifest(spark.createDataFrame([], DOCS)).count() == 0
