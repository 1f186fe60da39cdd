"""Revenue restatements: log against DuckDB, figures after a stopped run, months left unwritten."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tripmart.plans import restatements, restatements_sql
from tripmart.session import new_database
from tripmart.sources.catalog import drop_partition


def test_log_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd):
    assert assert_same(restatements.run_restate_revenue(spark, odd_dir), duck_odd, restatements_sql.RESTATE_REVENUE_SQL) > 0


@pytest.fixture
def tables(spark):
    db = new_database(spark, "restatements")
    return f"{db}.figures", f"{db}.log"


def additions(spark, *rows):
    """Additions made up for a test: (file, month, zone, trips, revenue) of the green feed."""
    schema = "filename string, month_key string, revenue_zone int, trips bigint, revenue string"
    return spark.createDataFrame(rows, schema).selectExpr(
        "'green' AS feed", "filename", "CAST(IF(month_key = 'none', NULL, month_key || '-01') AS timestamp_ntz) AS revenue_month",
        "revenue_zone", "trips", "CAST(revenue AS decimal(28,2)) AS revenue", "month_key")


FIRST = [("a", "2020-01", 1, 2, "5.00"), ("a", "2020-01", 2, 1, None), ("a", "2020-02", 1, 3, "1.00"), ("a", "none", None, 1, "2.50")]
SECOND = [("b", "2020-01", 2, 1, "4.00"), ("b", "none", None, 2, None)]


def stored(spark, table):
    return sorted((r.month_key, r.revenue_zone or 0, r.trips, r.revenue and str(r.revenue)) for r in spark.table(table).collect())


AFTER_BOTH = [("2020-01", 1, 2, "5.00"), ("2020-01", 2, 2, "4.00"), ("2020-02", 1, 3, "1.00"), ("none", 0, 3, "2.50")]


def test_only_months_of_the_file_are_written(spark, tables):
    figures, log = tables
    assert restatements.publish_files(spark, additions(spark, *FIRST), figures, log) == 1
    files = lambda: set(spark.table(figures).inputFiles())
    before = files()
    assert restatements.publish_files(spark, additions(spark, *FIRST, *SECOND), figures, log) == 1
    assert stored(spark, figures) == AFTER_BOTH
    assert before & files() == {f for f in before if "2020-02" in f}
    written = files()
    assert restatements.publish_files(spark, additions(spark, *FIRST, *SECOND), figures, log) == 0
    assert files() == written and spark.table(log).count() == 6


def test_run_stopped_after_the_log_is_finished_by_the_next(spark, tables, monkeypatch):
    figures, log = tables
    restatements.publish_files(spark, additions(spark, *FIRST), figures, log)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(restatements, "_set_figures", stop)
        with pytest.raises(RuntimeError):
            restatements.publish_files(spark, additions(spark, *FIRST, *SECOND), figures, log)
    # A month that was being replaced is gone.
    drop_partition(spark, figures, "month_key", "2020-01")
    assert stored(spark, figures) == [("2020-02", 1, 3, "1.00"), ("none", 0, 1, "2.50")]
    assert restatements.publish_files(spark, additions(spark, *FIRST, *SECOND), figures, log) == 0
    assert stored(spark, figures) == AFTER_BOTH
