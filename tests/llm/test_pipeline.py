import collections

import corpus_pipeline
from tests.llm.helpers import ODD, documents


def test_stages_keep_whole_rows(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    kept, before = docs, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, sf_small)
        assert kept.schema == docs.schema, name
        after = kept.count()
        assert 0.4 * before < after <= before
        before = after
    assert kept.select("text").distinct().count() == before


def test_run_packs_what_was_kept(spark, sf_small):
    pieces = corpus_pipeline.run(spark, sf_small).collect()
    filled = collections.Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert pieces and max(filled.values()) <= 1024
    assert sum(filled.values()) > 0.95 * 1024 * len(filled)


def test_stages_accept_odd_rows(spark, sf_small, tmp_path):
    path = str(tmp_path / "odd")
    documents(spark, ODD).write.parquet(path)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.read.parquet(path), sf_small).count() > 0, name
