"""Tip model: inputs against reference SQL, laws of the fitted model, explanations, save and reload."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripmart.plans import tips as T
from tripmart.plans import tips_sql as Q


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    return T.trained_model(spark, sf_small)


def test_features_match_reference_sql(spark, sf_small, duck_small):
    assert assert_same(T.features_of(spark, sf_small), duck_small, Q.TIP_FEATURES_SQL) > 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_feature_info_matches_reference_sql(spark, request, folder):
    from tests.oracle import duck_connection
    path = request.getfixturevalue(folder)
    con = duck_connection(path)
    assert_same(T.feature_info(T.features_of(spark, path)), con, Q.FEATURE_INFO_SQL, rel=1e-6)


def test_training_laws(fitted):
    _, metrics, features = fitted
    rows = {r.split: r for r in metrics.collect()}
    assert rows["train"].rows + rows["eval"].rows == T.labelled(features).count()
    assert rows["eval"].r2 >= 0.3
    assert 0.6 < rows["train"].rows / (rows["train"].rows + rows["eval"].rows) < 0.95


def test_evaluation_laws(spark, sf_small, fitted):
    model, _, features = fitted
    m = T.regression_metrics(model.transform(T.labelled(features))).first()
    assert m.rows == T.labelled(features).count()
    assert m.mse >= m.mae ** 2
    assert m.r2 >= 0.3


def test_attributions_sum_to_prediction_minus_baseline(fitted):
    model, _, features = fitted
    out = T.explain_predictions(model, features, k=7)
    rows = out.select("predicted_tip_amount", "baseline",
                      F.aggregate("top_features", F.lit(0.0), lambda a, x: a + x["attribution"]).alias("s"),
                      F.size("top_features").alias("n")).collect()
    for r in rows[:500]:
        assert r.n == 7
        assert abs(r.predicted_tip_amount - r.baseline - r.s) <= 1e-6 * max(1.0, abs(r.predicted_tip_amount))
    top3 = T.explain_predictions(model, features).select(F.size("top_features").alias("n")).distinct().collect()
    assert [r.n for r in top3] == [3]


def test_unseen_location_gets_a_prediction(spark, fitted):
    model, _, features = fitted
    # Made-up trip from a location id that never occurs in the data.
    row = spark.createDataFrame([(1, 2.0, "999999", None, None, 10.0, 0.0, 2.0)], features.schema)
    pred = T.predict(model, row).first()[T.PREDICTION]
    assert pred is not None and np.isfinite(pred)


def test_saved_model_predicts_the_same(spark, fitted, tmp_path):
    model, _, features = fitted
    path = T.save_model(model, str(tmp_path), "test")
    again = T.load_model(path)
    a = T.predict(model, T.labelled(features)).select(T.PREDICTION).collect()
    b = T.predict(again, T.labelled(features)).select(T.PREDICTION).collect()
    assert all(abs(x[0] - y[0]) <= 1e-9 * max(1.0, abs(x[0])) for x, y in zip(a, b))


def test_known_coefficients_are_recovered(spark):
    rng = np.random.default_rng(3)
    n = 4000
    fare = rng.uniform(3, 60, n)
    dist = rng.uniform(0.1, 20, n)
    pay = rng.choice(["1", "2"], n)
    pu = rng.choice(["10", "20", "30"], n)
    zone_effect = {"10": 0.0, "20": 0.5, "30": -0.25}
    tip = 0.2 * fare * (pay == "1") + 0.05 * dist + np.array([zone_effect[z] for z in pu])
    rows = [(1, float(d), z, "5", p, float(f), 0.0, float(t)) for d, z, p, f, t in zip(dist, pu, pay, fare, tip)]
    df = spark.createDataFrame(rows, "passenger_count bigint, trip_distance double, PULocationID string, "
                                     "DOLocationID string, payment_type string, fare_amount double, "
                                     "tolls_amount double, tip_amount double")
    model, metrics = T.train_tip_model(df)
    assert min(r.r2 for r in metrics.collect()) > 0.999
    got = np.array([r[0] for r in T.predict(model, df).select(T.PREDICTION).collect()])
    # Inputs are winsorised at the 0.1% / 99.9% training quantiles, which moves the
    # few most extreme distances by at most a few hundredths of a mile.
    assert np.allclose(got, tip, atol=5e-3)
    assert np.mean(np.abs(got - tip) < 1e-6) > 0.99


def test_tuning_marks_exactly_one_best(spark, sf_tiny):
    best, table = T.tune_tip_model(T.features_of(spark, sf_tiny), trials=3, parallel=2)
    rows = table.collect()
    assert len(rows) == 3 and sum(r.is_best for r in rows) == 1
    assert all(0 <= r.l1 <= 20 and r.l2 in (0.0, 0.1, 1.0, 10.0) for r in rows)
    best_row = [r for r in rows if r.is_best][0]
    assert best_row.eval_rmse == min(r.eval_rmse for r in rows)


def test_fit_equals_weighted_least_squares_in_numpy(spark, sf_tiny):
    features = T.features_of(spark, sf_tiny)
    model, _ = T.train_tip_model(features)
    train = T.with_split(T.labelled(features)).filter(F.col("split") == "train")
    assembled = model.transform(train).select("__features", "__weight", T.LABEL).collect()
    x = np.array([r["__features"].toArray() for r in assembled])
    w = np.array([r["__weight"] for r in assembled])
    y = np.array([r[T.LABEL] for r in assembled])
    design = np.hstack([x, np.ones((len(x), 1))])
    sw = np.sqrt(w)[:, None]
    coef, *_ = np.linalg.lstsq(design * sw, y * sw[:, 0], rcond=None)
    ours = np.array([r[T.PREDICTION] for r in model.transform(train).select(T.PREDICTION).collect()])
    theirs = design @ coef
    # Rank-deficient one-hot columns make coefficients non-unique; fitted values are unique.
    assert np.allclose(ours, theirs, atol=1e-4 * max(1.0, np.abs(theirs).max()))
