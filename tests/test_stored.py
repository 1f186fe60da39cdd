"""Tables that are kept until their input files change."""

from __future__ import annotations

import pytest

from tripmart.session import new_run_dir
from tripmart.sources.stored import BUILD_SETTINGS, stored_table


def test_built_once_and_again_after_an_input_changed(spark):
    inputs, built = new_run_dir(spark, "test_inputs"), []

    def build():
        built.append(1)
        return spark.read.parquet(inputs).selectExpr("id", "id % 2 AS half")

    read = lambda: sorted(r.id for r in stored_table(spark, "test_stored", [inputs], build, ["half"]).collect())
    spark.range(3).write.parquet(inputs)
    assert read() == read() == [0, 1, 2] and len(built) == 1
    spark.range(3, 5).write.mode("append").parquet(inputs)
    assert read() == read() == [0, 1, 2, 3, 4] and len(built) == 2


def test_a_build_that_fails_is_never_read(spark):
    inputs = new_run_dir(spark, "test_inputs")
    spark.range(3).write.parquet(inputs)
    broken = lambda: spark.range(3).selectExpr("raise_error('stopped') AS id")
    with pytest.raises(Exception, match="stopped"):
        stored_table(spark, "test_broken", [inputs], broken)
    assert stored_table(spark, "test_broken", [inputs], lambda: spark.range(7)).count() == 7


def test_builds_use_small_tasks_and_leave_the_session_as_it_was(spark):
    inputs = new_run_dir(spark, "test_inputs")
    spark.range(3).write.parquet(inputs)
    settings = lambda: {name: spark.conf.get(name) for name in BUILD_SETTINGS}
    before, during = settings(), []

    def build(value):
        during.append(settings())
        return spark.range(300).selectExpr(f"{value} AS id", "id % 150 AS part")

    with pytest.raises(Exception, match="stopped"):
        stored_table(spark, "test_settings", [inputs], lambda: build("raise_error('stopped')"), ["part"])
    assert settings() == before
    # More partitions than files may be open at once.
    stored = stored_table(spark, "test_settings", [inputs], lambda: build("id"), ["part"])
    assert sorted((r.id, r.part) for r in stored.collect()) == [(i, i % 150) for i in range(300)]
    assert settings() == before and during == [BUILD_SETTINGS] * 2 and before != BUILD_SETTINGS
