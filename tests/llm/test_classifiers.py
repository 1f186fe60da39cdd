import random

import pytest

from tests.llm.helpers import DOCS, ODD, documents, invented_text
from tripmart.llm import quality, toxicity
from tripmart.llm.labels import fold, labelled_sample

LABELS = "doc_id bigint, quality int, toxic int"


@pytest.mark.parametrize("run, label", [(quality.run_score_quality, "quality"), (toxicity.run_score_toxicity, "toxic")])
def test_held_out_accuracy(spark, sf_small, run, label):
    out = run(spark, f"{sf_small}/../sf0.1")
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    assert out.filter("score IS NULL OR score < 0 OR score > 1").count() == 0
    held = out.filter("held_out").join(spark.read.parquet(f"{sf_small}/../sf0.1/labels.parquet"), "doc_id")
    rows = held.filter(f"{label} IS NOT NULL").selectExpr(f"{label} AS truth", "predicted").collect()
    for truth in (0, 1):
        own = [r.predicted for r in rows if r.truth == truth]
        assert sum(p == truth for p in own) >= 0.9 * len(own)


def test_insults_are_found_by_their_beginning(spark):
    # Invented words; those that begin with "grumbl" stand for insults.
    rng = random.Random(4)
    bad = lambda: "grumbl" + rng.choice(["ing", "er", "ed", "osh", "ic", "ant"])
    rows, labels = [], []
    for i in range(500):
        words = invented_text(rng, 40).split()
        toxic = i % 4 == 0
        if toxic:
            words[5:5] = ["you", bad(), bad()]
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    model = toxicity.train(documents(spark, rows), spark.createDataFrame(labels, LABELS))
    tests = [(1, invented_text(rng, 40) + " you grumblous grumbly"), (2, invented_text(rng, 40)), (3, None), (None, "")]
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(spark, tests), model).collect()}
    assert scores[1] > 0.5 and max(scores[2], scores[3], scores[None]) < 0.5


@pytest.mark.parametrize("module, score, least", [(quality, quality.score_quality, 0.5), (toxicity, toxicity.score_toxicity, 0)])
def test_odd_rows_and_missing_labels(spark, module, score, least):
    docs, none = documents(spark, ODD), spark.createDataFrame([], LABELS)
    scores = [r.score for r in score(docs, module.train(docs, none)).collect()]
    assert scores == [least] * len(ODD)
    odd = spark.createDataFrame([(1, 1, 0), (2, None, None), (None, 0, 1), (4, 0, 1), (4, 1, 0), (5, 1, 1), (7, 0, 0)], LABELS)
    model = module.train(docs, odd)
    got = score(docs.selectExpr("*", "1 AS score", "2 AS label"), model).collect()
    assert len(got) == len(ODD) and all(0 <= r.score <= 1 for r in got)
    assert score(spark.createDataFrame([], DOCS), model).count() == 0


def test_sample_leaves_out_one_fold(spark):
    docs = documents(spark, [(i, str(i)) for i in range(200)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)], LABELS)
    sample = labelled_sample(docs, labels, "quality", 1000)
    held = {str(r.doc_id) for r in docs.filter(fold() == 0).collect()}
    assert held and held.isdisjoint(r.text for r in sample.collect())
    assert labelled_sample(docs, labels, "quality", 30).count() == 30


def test_sample_takes_one_row_of_a_repeated_id(spark):
    docs = documents(spark, [(i, str(i)) for i in range(100)] + [(i % 7, f"again {i}") for i in range(300)])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(100)], LABELS)
    learnt = docs.filter(fold() != 0).select("doc_id").distinct().count()
    assert labelled_sample(docs.repartition(3), labels, "quality", 1000).count() == learnt
    assert labelled_sample(docs, labels, "quality", 30).count() == 30


def test_rejected_rows_go_and_others_stay_whole(spark):
    docs = documents(spark, ODD)
    model = quality.train(docs, spark.createDataFrame([], LABELS))
    assert quality.keep_good(docs, model).exceptAll(docs).count() == 0
    assert quality.keep_good(docs, model).count() == len(ODD)
    assert quality.keep_good(docs, model, least=0.6).count() == 0
