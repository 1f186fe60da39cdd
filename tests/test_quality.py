"""Data checks against reference SQL, and planted faults counted exactly."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tripmart.plans import quality as D
from tripmart.plans import quality_sql as Q

CASES = [
    ("check_unique_tripid", D.run_check_unique_tripid, Q.CHECK_UNIQUE_TRIPID_SQL),
    ("check_not_null", D.run_check_not_null, Q.CHECK_NOT_NULL_SQL),
    ("check_zone_relationship", D.run_check_zone_relationship, Q.CHECK_ZONE_RELATIONSHIP_SQL),
    ("check_payment_type_values", D.run_check_payment_type_values, Q.CHECK_PAYMENT_TYPE_VALUES_SQL),
    ("quality_report", D.run_quality_report, Q.QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, job, sql):
    assert_same(job(spark, sf_small), duck_small, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_planted_faults_are_counted(spark):
    zones = spark.createDataFrame([(1,), (2,)], "locationid int")
    df = spark.createDataFrame([("a", 1, 1), ("a", 3, 7), (None, None, 0), ("b", 2, None)],
                               "id string, loc int, pay int")
    models = {"m": df}
    checks = [D.Check("m", "id", "unique"), D.Check("m", "id", "not_null"),
              D.Check("m", "loc", "relationships"), D.Check("m", "pay", "accepted_values", "error")]
    got = {r["check"]: (r["failures"], r["status"]) for r in D.quality_report(models, zones, checks).collect()}
    assert got == {"unique": (1, "warn"), "not_null": (1, "warn"), "relationships": (1, "warn"),
                   "accepted_values": (2, "error")}
    with pytest.raises(D.QualityError):
        D.enforce(D.quality_report(models, zones, checks))


def test_freshness_against_pinned_time(spark, sf_small, duck_small):
    got = D.run_check_freshness(spark, sf_small, as_of="2022-01-01 00:00:00", warn_after_hours=24,
                                error_after_hours=24 * 400)
    sql = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, max({c}) AS newest FROM {t}"
        for t, c in (("green_trips", "lpep_pickup_datetime"), ("yellow_trips", "tpep_pickup_datetime"),
                     ("fhv_trips", "pickup_datetime"), ("hvfhv_trips", "pickup_datetime")))
    sql = f"""SELECT table_name, newest,
        (epoch_us(TIMESTAMP '2022-01-01') - epoch_us(newest)) / 3.6e9 AS age_hours,
        CASE WHEN (epoch_us(TIMESTAMP '2022-01-01') - epoch_us(newest)) / 3.6e9 <= 24 THEN 'pass'
             WHEN (epoch_us(TIMESTAMP '2022-01-01') - epoch_us(newest)) / 3.6e9 <= 9600 THEN 'warn'
             ELSE 'error' END AS status FROM ({sql})"""
    assert assert_same(got, duck_small, sql) == 4
