import collections
import functools
import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import DOCS, ODD, documents, invented_text
from tripmart.llm import katz


@pytest.mark.parametrize("per_bucket", [2_000_000, 40_000])
def test_base_scores_and_better_prediction(spark, sf_small, monkeypatch, per_bucket):
    monkeypatch.setattr(katz, "ENTRIES_PER_BUCKET", per_bucket)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 300_000)
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None]
             for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = collections.Counter(w for i, t in texts.items() if not held[i] for w in t)
    total = sum(counts.values())
    rows = katz.run_score_texts(spark, sf_small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = texts[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
        assert math.isfinite(r.score) and r.score < 0
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def test_every_distribution_adds_up_to_one():
    rng = np.random.default_rng(5)
    single = rng.dirichlet(np.ones(50)) * 0.98  # the rest is for unknown words
    before = np.repeat(np.arange(30, dtype=np.uint64), 50)
    counts = rng.poisson(rng.choice([0.05, 0.5, 8], 30).repeat(50))
    logs = katz.pair_logs(before, np.tile(np.arange(50), 30), counts, np.tile(single, 30)).reshape(30, 50)
    seen = counts.reshape(30, 50) > 0
    for i in range(30):
        left = 1 - (10 ** logs[i][seen[i]]).sum()
        unknown = left / (1 - single[seen[i]].sum()) * 0.02
        assert math.isclose((10 ** logs[i]).sum() + unknown, 1, rel_tol=1e-6)


def katz_scores(texts, learns, order):
    """Scores by the definition, over dictionaries of whole contexts."""
    tokens = {i: (t or "").lower().split() + ["</s>"] for i, t in texts}
    # What stands before a token: at most n - 1 tokens, or fewer after the text's beginning.
    before = lambda own, t, n: tuple((["<s>"] + own[:t])[-(n - 1):])
    single = collections.Counter(w for i, own in tokens.items() if learns(i) for w in own)
    size = sum(single.values()) + 0.1 * (len(single) + 1)
    seen = {n: collections.defaultdict(collections.Counter) for n in range(2, order + 1)}
    for i, own in tokens.items():
        for t, w in enumerate(own if learns(i) else []):
            for n in seen:
                seen[n][before(own, t, n)][w] += 1
    kept = {n: katz.discounts(katz.how_often(np.array([c for words in seen[n].values() for c in words.values()]))) for n in seen}

    @functools.cache
    def probability(context, w, n):
        if n == 1:
            return (single[w] + 0.1) / size
        shorter = context if context == ("<s>",) else context[-(n - 2):] if n > 2 else ()
        words = seen[n].get(context, {})
        total = sum(words.values()) + 1
        if w in words:
            return kept[n][min(words[w], katz.TRUSTED + 1)] * words[w] / total
        return rest(context, n) * probability(shorter, w, n - 1)

    @functools.cache
    def rest(context, n):
        shorter = context if context == ("<s>",) else context[-(n - 2):] if n > 2 else ()
        words = seen[n].get(context, {})
        total = sum(words.values()) + 1
        left = 1 - sum(kept[n][min(c, katz.TRUSTED + 1)] * c / total for c in words.values())
        return left / (1 - sum(probability(shorter, w, n - 1) for w in words))

    return {i: sum(math.log10(probability(before(own, t, order), w, order)) for t, w in enumerate(own)) for i, own in tokens.items()}


@pytest.mark.parametrize("order, per_bucket", [(2, 2_000_000), (2, 500), (3, 500), (4, 3_000)])
def test_scores_equal_the_definition(spark, monkeypatch, order, per_bucket):
    monkeypatch.setattr(katz, "ENTRIES_PER_BUCKET", per_bucket)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 5_000)
    rng = random.Random(order)
    words = invented_text(rng, 60).split()
    # Few words, some of them very frequent, so that runs recur and their contexts are dealt to several buckets.
    texts = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(60)], k=rng.randint(0, 60)))) for i in range(300)] + [(300, None)]
    expected = katz_scores(texts, lambda i: i % 7 != 0, order)
    rows = katz.score_texts(documents(spark, texts).repartition(3), F.col("doc_id") % 7 != 0, order=order).collect()
    assert len(rows) == len(texts)
    assert all(math.isclose(r.score, expected[r.doc_id], rel_tol=1e-5) for r in rows)


def test_runs_after_frequent_words_are_dealt_to_several_buckets():
    rng = np.random.default_rng(3)
    places = np.append(np.where(np.arange(9_999) % 2, 1, rng.integers(2, 2_000, 9_999)), 0)
    block = katz.Block(places, np.array([10_000]), np.arange(1, 2_001, dtype=np.uint64), np.bincount(places, minlength=2_000).astype(np.uint64))
    runs = katz.find_runs(block, 2, 50, 500)
    frequent = runs.before == 2 * 2 + 1
    assert frequent.sum() > 1_500 and np.bincount(runs.bucket[frequent]).max() < 400
    rare = runs.before % 2 == 0
    assert all(len(set(runs.bucket[runs.before == b])) == 1 for b in np.unique(runs.before[rare]))


def test_scores_do_not_depend_on_the_number_of_buckets(spark, monkeypatch):
    rng = random.Random(9)
    docs = documents(spark, [(i, invented_text(rng, 150)) for i in range(200)])
    scores = []
    for per_bucket in (2_000_000, 4_000):
        monkeypatch.setattr(katz, "ENTRIES_PER_BUCKET", per_bucket)
        scores.append({r.doc_id: r.score for r in katz.score_texts(docs, F.col("doc_id") % 10 != 0).collect()})
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-5) for i in range(200))


def test_odd_rows(spark):
    rows = katz.score_texts(documents(spark, ODD).repartition(3), F.coalesce(F.col("doc_id") != 5, F.lit(True))).collect()
    assert len(rows) == len(ODD) and all(math.isfinite(r.score) for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert katz.score_texts(documents(spark, ODD), F.lit(False)).filter("n_known > 0 OR train_tokens > 0").count() == 0
    assert katz.score_texts(spark.createDataFrame([], DOCS), F.lit(True)).count() == 0
