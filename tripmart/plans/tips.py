"""Tip model: feature table, linear regression, tuning, evaluation, scoring and explanations.

Everything runs in MLlib: imputation, category indexing (unseen and NULL
categories get their own bucket), one-hot encoding and a linear regression
fitted from distributed sums.  The train/evaluation split hashes each row, so
it is the same on every run and needs no shuffle.
"""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.session import new_database, new_run_dir
from tripmart.sources.tables import read_feed

NUMERIC = ["passenger_count", "trip_distance", "fare_amount", "tolls_amount"]
CATEGORICAL = ["PULocationID", "DOLocationID", "payment_type"]
FEATURES = ["passenger_count", "trip_distance", "PULocationID", "DOLocationID", "payment_type",
            "fare_amount", "tolls_amount"]
LABEL = "tip_amount"
PREDICTION = "predicted_tip_amount"
TRAIN_SHARE = 8  # of 10 hash buckets


def tip_features(yellow: DataFrame) -> DataFrame:
    """Trips with a nonzero fare: numeric features as given, ids and payment type as decimal text."""
    return yellow.filter(F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0)).select(
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("PULocationID").cast("bigint").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("bigint").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("bigint").cast("string").alias("payment_type"),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tolls_amount").cast("double").alias("tolls_amount"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
    )


def labelled(features: DataFrame) -> DataFrame:
    return features.filter(F.col(LABEL).isNotNull())


def split_column() -> Column:
    """``train`` or ``eval`` from a hash of the row's values: about 80/20, the same on every run."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in FEATURES + [LABEL]]), F.lit(10))
    return F.when(bucket < TRAIN_SHARE, "train").otherwise("eval")


def with_split(features: DataFrame) -> DataFrame:
    return features.withColumn("split", split_column())


CARD = "1"  # payment type code of credit card, the only payment whose tips are recorded
FARE_SCALE = 10.0  # dollars; tip noise grows with the fare beyond this


def numeric_bounds(train: DataFrame, lo: float = 0.001, hi: float = 0.999) -> dict[str, tuple[float, float]]:
    """Winsorising bounds of each numeric feature: approximate training quantiles, one distributed pass."""
    row = train.select(*[F.percentile_approx(F.col(c).cast("double"), [lo, hi], 10_000).alias(c)
                         for c in NUMERIC]).first()
    out = {}
    for c in NUMERIC:
        q = row[c] or [None, None]
        out[c] = (q[0] if q[0] is not None else 0.0, q[1] if q[1] is not None else 0.0)
    return out


def tip_pipeline(bounds: dict[str, tuple[float, float]], reg_param: float = 0.0,
                 elastic_net: float = 0.0) -> Pipeline:
    """Linear tip model.

    * Numeric inputs are winsorised to training bounds, so a handful of absurd
      distances or fares cannot drive predictions for other rows.
    * Card tips scale with the fare, so card rows get an unbounded fare slope of their own.
    * Rows are weighted by 1 / (1 + (fare / 10)^2): tip noise grows with the
      fare, and weighted least squares keeps huge-fare rows from pulling the
      category weights of their zones.
    """
    clipped = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN least(greatest(CAST({c} AS DOUBLE), {lo!r}), {hi!r}) END AS __num_{c}"
                        for c, (lo, hi) in bounds.items())
    prepare = SQLTransformer(statement=(
        f"SELECT *, {clipped}, "
        f"CASE WHEN payment_type = '{CARD}' THEN CAST(fare_amount AS DOUBLE) ELSE 0.0 END AS __num_card_fare, "
        f"1.0 / (1.0 + power(coalesce(CAST(fare_amount AS DOUBLE), 0.0) / {FARE_SCALE}, 2)) AS __weight "
        f"FROM __THIS__"))
    numeric = NUMERIC + ["card_fare"]
    impute = Imputer(inputCols=[f"__num_{c}" for c in numeric], outputCols=[f"__imp_{c}" for c in numeric],
                     strategy="mean")
    index = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"__idx_{c}" for c in CATEGORICAL],
                          handleInvalid="keep", stringOrderType="alphabetAsc")
    onehot = OneHotEncoder(inputCols=[f"__idx_{c}" for c in CATEGORICAL],
                           outputCols=[f"__vec_{c}" for c in CATEGORICAL], handleInvalid="keep", dropLast=True)
    assemble = VectorAssembler(inputCols=[f"__imp_{c}" for c in numeric] + [f"__vec_{c}" for c in CATEGORICAL],
                               outputCol="__features")
    lr = LinearRegression(featuresCol="__features", labelCol=LABEL, predictionCol=PREDICTION,
                          weightCol="__weight", regParam=reg_param, elasticNetParam=elastic_net,
                          standardization=True)
    return Pipeline(stages=[prepare, impute, index, onehot, assemble, lr])


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Feature and label columns unchanged plus the predicted tip."""
    return model.transform(features).select(*features.columns, PREDICTION)


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """rows, mean absolute error, mean squared error and R^2 in one aggregation."""
    err = F.col(prediction) - F.col(label)
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
                     F.avg(err * err).alias("mse"), F.sum(err * err).alias("sse"),
                     F.var_pop(label).alias("var"))
    return agg.select("rows", "mae", "mse",
                      (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("rows"))).alias("r2"))


def save_model(model: PipelineModel, base: str, version: str) -> str:
    path = f"{base}/tip_model/{version}"
    model.write().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def train_tip_model(features: DataFrame, reg_param: float = 0.0,
                    elastic_net: float = 0.0) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training part; returns the model and metrics of both parts."""
    data = with_split(labelled(features))
    train = data.filter(F.col("split") == "train")
    model = tip_pipeline(numeric_bounds(train), reg_param, elastic_net).fit(train)
    scored = model.transform(data)
    metrics = (scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col(PREDICTION) - F.col(LABEL))).alias("mae"),
        F.sqrt(F.avg((F.col(PREDICTION) - F.col(LABEL)) ** 2)).alias("rmse"),
        F.sum((F.col(PREDICTION) - F.col(LABEL)) ** 2).alias("sse"),
        F.var_pop(LABEL).alias("var"))
        .select("split", "rows", "mae", "rmse",
                (F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("rows"))).alias("r2")))
    return model, metrics


def draw_trials(trials: int, seed: int = 7) -> list[tuple[float, float]]:
    """(l1, l2) per trial: l1 uniform in [0, 20], l2 from {0, 0.1, 1, 10}."""
    rng = random.Random(seed)
    return [(round(rng.uniform(0.0, 20.0), 6), rng.choice([0.0, 0.1, 1.0, 10.0])) for _ in range(trials)]


def regularisation(l1: float, l2: float) -> tuple[float, float]:
    """MLlib's (regParam, elasticNetParam) for L1 and L2 penalties."""
    total = l1 + l2
    return total, (l1 / total if total > 0 else 0.0)


def tune_tip_model(features: DataFrame, trials: int = 5, parallel: int = 2,
                   seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit one model per trial (``parallel`` at a time) and keep the lowest evaluation RMSE."""
    data = with_split(labelled(features))
    train = data.filter(F.col("split") == "train").cache()
    evaluation = data.filter(F.col("split") == "eval")
    draws = draw_trials(trials, seed)
    bounds = numeric_bounds(train)

    def run(i_draw):
        i, (l1, l2) = i_draw
        model = tip_pipeline(bounds, *regularisation(l1, l2)).fit(train)
        m = regression_metrics(model.transform(evaluation)).first()
        rmse = float(m["mse"]) ** 0.5 if m["mse"] is not None else None
        return i + 1, l1, l2, rmse, m["r2"], model

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(run, enumerate(draws)))
    train.unpersist()
    best = min(results, key=lambda r: (r[3] is None, r[3]))
    rows = [(t, l1, l2, rmse, r2, t == best[0]) for t, l1, l2, rmse, r2, _ in results]
    spark = features.sparkSession
    table = spark.createDataFrame(rows, "trial int, l1 double, l2 double, eval_rmse double, eval_r2 double, "
                                        "is_best boolean")
    return best[5], table


def feature_info(features: DataFrame) -> DataFrame:
    """Per model input: min, max, mean, sample stddev (numeric), distinct categories, NULL count."""
    data = labelled(features)
    aggs = []
    for c in NUMERIC:
        aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max"),
                 F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__std"),
                 F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    for c in CATEGORICAL:
        aggs += [F.count_distinct(c).alias(f"{c}__cats"), F.count_if(F.col(c).isNull()).alias(f"{c}__nulls")]
    one = data.agg(*aggs)
    none = F.lit(None)
    rows = [F.struct(F.lit(c).alias("input_column"), F.col(f"{c}__min").alias("min"),
                     F.col(f"{c}__max").alias("max"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__std").alias("stddev"), none.cast("bigint").alias("category_count"),
                     F.col(f"{c}__nulls").cast("bigint").alias("null_count")) for c in NUMERIC]
    rows += [F.struct(F.lit(c).alias("input_column"), none.cast("double").alias("min"),
                      none.cast("double").alias("max"), none.cast("double").alias("mean"),
                      none.cast("double").alias("stddev"), F.col(f"{c}__cats").cast("bigint").alias("category_count"),
                      F.col(f"{c}__nulls").cast("bigint").alias("null_count")) for c in CATEGORICAL]
    return one.select(F.inline(F.array(*rows)))


def _contributions(model: PipelineModel) -> dict[str, Column]:
    """Each feature's contribution to a row's prediction; they sum to prediction minus intercept.

    Numeric: coefficient times the winsorised, imputed value; categorical: the
    weight of the row's category (0 for the unseen bucket).  The card-only fare
    slope belongs to the fare.
    """
    coef = model.stages[-1].coefficients.toArray().tolist()
    # With invalid categories kept and the last slot dropped, each one-hot vector has as many
    # slots as its indexer's categories (labels plus the NULL/unseen bucket).
    sizes = model.stages[3].categorySizes
    out = {}
    for i, c in enumerate(NUMERIC):
        out[c] = F.lit(coef[i]) * F.col(f"__imp_{c}")
    out["fare_amount"] = out["fare_amount"] + F.lit(coef[len(NUMERIC)]) * F.col("__imp_card_fare")
    offset = len(NUMERIC) + 1
    for c, size in zip(CATEGORICAL, sizes):
        weights = F.array(*[F.lit(w) for w in coef[offset:offset + size]])
        idx = F.col(f"__idx_{c}").cast("int")
        out[c] = F.when(idx < size, F.element_at(weights, idx + 1)).otherwise(F.lit(0.0))
        offset += size
    return out


def explain_predictions(model: PipelineModel, features: DataFrame, k: int = 3) -> DataFrame:
    """Prediction, baseline and the k largest attributions per row.

    The baseline is the model's prediction at the mean of its training input
    vectors.  A feature's attribution is its contribution minus its mean
    contribution over the training rows, so the attributions of a row sum to
    its prediction minus the baseline.
    """
    data = labelled(features)
    train = with_split(data).filter(F.col("split") == "train")
    contrib = _contributions(model)
    means = model.transform(train).agg(*[F.avg(v).alias(c) for c, v in contrib.items()]).first()
    intercept = model.stages[-1].intercept
    baseline = intercept + sum(float(means[c] or 0.0) for c in FEATURES)
    scored = model.transform(data)
    attrs = [F.struct(F.lit(c).alias("feature"), (contrib[c] - F.lit(float(means[c] or 0.0))).alias("attribution"))
             for c in FEATURES]
    ranked = F.transform(
        F.sort_array(F.transform(F.array(*attrs), lambda a: F.struct(
            (-F.abs(a["attribution"])).alias("key"), a["feature"].alias("feature"),
            a["attribution"].alias("attribution")))),
        lambda a: F.struct(a["feature"].alias("feature"), a["attribution"].alias("attribution")))
    return scored.select(*features.columns, PREDICTION, F.lit(baseline).alias("baseline"),
                         F.slice(ranked, 1, k).alias("top_features"))


# Jobs over a data folder -------------------------------------------------------------------

MODEL_VERSION = "v1"


def features_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return tip_features(read_feed(spark, data_dir, feeds.YELLOW))


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table written once and read back, so training passes rescan only it."""
    db = new_database(spark, "tips")
    features_of(spark, data_dir).write.format("parquet").saveAsTable(f"{db}.tip_features")
    return spark.table(f"{db}.tip_features")


def trained_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, DataFrame]:
    features = stored_features(spark, data_dir)
    model, metrics = train_tip_model(features)
    return model, metrics, features


def run_tip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tip model's feature table, written and read back."""
    return stored_features(spark, data_dir)


def run_train_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tip model, save it under a version and report train and evaluation metrics."""
    model, metrics, _ = trained_model(spark, data_dir)
    save_model(model, new_run_dir(spark, "models"), MODEL_VERSION)
    return metrics


def run_tune_tip_model(spark: SparkSession, data_dir: str, trials: int = 5, parallel: int = 2) -> DataFrame:
    """Regularisation search over several trials; the best model is saved."""
    best, table = tune_tip_model(stored_features(spark, data_dir), trials, parallel)
    save_model(best, new_run_dir(spark, "models"), f"{MODEL_VERSION}-tuned")
    return table


def run_feature_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each model input over labelled rows."""
    return feature_info(features_of(spark, data_dir))


def run_evaluate_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the trained model over all labelled rows, training rows included."""
    model, _, features = trained_model(spark, data_dir)
    m = regression_metrics(model.transform(labelled(features)))
    return m.select("rows", F.col("mae").alias("mean_absolute_error"),
                    F.col("mse").alias("mean_squared_error"), F.col("r2").alias("r2_score"))


def run_predict_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled feature row with its predicted tip."""
    model, _, features = trained_model(spark, data_dir)
    return predict(model, labelled(features))


def run_explain_predictions(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Predicted tip, baseline and the k features that moved each prediction most."""
    model, _, features = trained_model(spark, data_dir)
    return explain_predictions(model, features, k)


def score_instances(model: PipelineModel, instances: DataFrame, version: str,
                    id_column: str = "instance_id") -> DataFrame:
    """Score instance rows (feature columns plus an id) with a loaded model."""
    cols = [c for c in FEATURES if c in instances.columns]
    typed = instances.select(id_column, *[F.col(c).cast(_FEATURE_TYPES[c]).alias(c) for c in cols])
    return model.transform(typed).select(id_column, F.lit(version).alias("model_version"), PREDICTION)


_FEATURE_TYPES = {"passenger_count": "bigint", "trip_distance": "double", "PULocationID": "string",
                  "DOLocationID": "string", "payment_type": "string", "fare_amount": "double",
                  "tolls_amount": "double"}

