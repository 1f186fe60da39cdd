"""Data-quality checks: each check is a query that finds or counts failing records.

Checks run over stored models (written once by the build), so each check is
one scan; relationship checks join the small zone lookup, and the report is a
union of one-row aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.plans import marts, staging
from tripmart.session import new_database
from tripmart.sources.tables import read_feed, read_zones

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their count."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose column is NULL."""
    return df.filter(F.col(column).isNull())


def check_relationship(df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows whose non-NULL value has no parent row."""
    keys = parent.select(F.col(parent_key).alias("__parent")).distinct()
    return df.filter(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("__parent"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose non-NULL value is outside the accepted list."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def check_freshness(frames: dict[str, tuple[DataFrame, str]], as_of: str | None = None,
                    warn_after_hours: float = 24.0, error_after_hours: float = 48.0) -> DataFrame:
    """Newest timestamp per table, its age in hours at ``as_of`` and pass / warn / error."""
    ref = F.lit(as_of).cast("timestamp_ntz") if as_of else F.localtimestamp()
    out = None
    for name, (df, column) in frames.items():
        one = df.agg(F.max(column).alias("newest")).select(F.lit(name).alias("table_name"), "newest")
        out = one if out is None else out.unionByName(one)
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), ref).cast("double") / 3.6e9
    return out.withColumn("age_hours", age).withColumn(
        "status", F.when(F.col("age_hours") <= warn_after_hours, "pass")
        .when(F.col("age_hours") <= error_after_hours, "warn").otherwise("error"))


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str            # unique, not_null, relationships, accepted_values
    severity: str = "warn"


DECLARED_CHECKS = [
    *[c for m in ("stage_green", "stage_yellow") for c in (
        Check(m, "tripid", "unique"), Check(m, "tripid", "not_null"),
        Check(m, "pickup_locationid", "relationships"), Check(m, "dropoff_locationid", "relationships"),
        Check(m, "payment_type", "accepted_values"))],
    Check("stage_fhv", "tripid", "unique"), Check("stage_fhv", "tripid", "not_null"),
    Check("stage_fhv", "dispatching_base_num", "not_null"),
    Check("stage_fhv", "pickup_locationid", "relationships"),
    Check("stage_fhv", "dropoff_locationid", "relationships"),
    Check("monthly_zone_revenue", "revenue_monthly_total_amount", "not_null", "error"),
]


def _row_checks(model_name: str, model: DataFrame, checks: Sequence[Check], zones: DataFrame) -> DataFrame:
    """All row-level checks of one model (not_null, relationships, accepted_values) in one scan.

    Relationship lookups are size-checked broadcast joins that only flag rows;
    the counts are conditional aggregates, reshaped into one row per check.
    """
    keys = zones.select(F.col("locationid").alias("__key")).distinct()
    flagged = model
    conds = []
    for i, c in enumerate(checks):
        if c.kind == "not_null":
            conds.append(F.col(c.column).isNull())
        elif c.kind == "accepted_values":
            conds.append(F.col(c.column).isNotNull() & ~F.col(c.column).isin(list(ACCEPTED_PAYMENT_TYPES)))
        else:
            hit = f"__hit{i}"
            flagged = flagged.join(keys.withColumn(hit, F.lit(True)), F.col(c.column) == F.col("__key"), "left") \
                .drop("__key")
            conds.append(F.col(c.column).isNotNull() & F.col(hit).isNull())
    counts = flagged.agg(*[F.count_if(cond).alias(f"__n{i}") for i, cond in enumerate(conds)])
    rows = [F.struct(F.lit(model_name).alias("model"), F.lit(c.column).alias("column_name"),
                     F.lit(c.kind).alias("check"), F.lit(c.severity).alias("severity"),
                     F.col(f"__n{i}").cast("bigint").alias("failures")) for i, c in enumerate(checks)]
    return counts.select(F.inline(F.array(*rows)))


def _unique_check(check: Check, model: DataFrame) -> DataFrame:
    return check_unique(model, check.column).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.model).alias("model"), F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check"), F.lit(check.severity).alias("severity"), "failures")


def quality_report(models: dict[str, DataFrame], zones: DataFrame,
                   checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Failures per check with pass / warn / error status.

    Each model is scanned once for its row-level checks and once per
    uniqueness check (a grouped count, reduced map-side).
    """
    parts = []
    for name in dict.fromkeys(c.model for c in checks):
        mine = [c for c in checks if c.model == name]
        row_level = [c for c in mine if c.kind != "unique"]
        if row_level:
            parts.append(_row_checks(name, models[name], row_level, zones))
        parts += [_unique_check(c, models[name]) for c in mine if c.kind == "unique"]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity")))


class QualityError(RuntimeError):
    """Raised when an error-severity check fails."""


def enforce(report: DataFrame) -> DataFrame:
    """Stop with ``QualityError`` if any error-severity check failed; else return the report."""
    failed = report.filter(F.col("status") == "error").select("model", "column_name", "check").collect()
    if failed:
        raise QualityError(f"error-severity checks failed: {[tuple(r) for r in failed]}")
    return report


def stored_models(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Write the named staging models (and the revenue mart when asked) once and read them back."""
    db = new_database(spark, "checks")
    green, yellow = read_feed(spark, data_dir, feeds.GREEN), read_feed(spark, data_dir, feeds.YELLOW)
    zones = read_zones(spark, data_dir)
    plans = {
        "stage_green": lambda: staging.stage_green(green),
        "stage_yellow": lambda: staging.stage_yellow(yellow),
        "stage_fhv": lambda: staging.stage_fhv(read_feed(spark, data_dir, feeds.FHV)),
    }
    out = {}
    for name in names:
        if name in plans:
            plans[name]().write.format("parquet").saveAsTable(f"{db}.{name}")
            out[name] = spark.table(f"{db}.{name}")
    if "monthly_zone_revenue" in names:
        g = out["stage_green"] if "stage_green" in out else staging.stage_green(green)
        y = out["stage_yellow"] if "stage_yellow" in out else staging.stage_yellow(yellow)
        fact = marts.fact_trips(g, y, staging.dim_zones(zones))
        marts.monthly_zone_revenue(fact).write.format("parquet").saveAsTable(f"{db}.monthly_zone_revenue")
        out["monthly_zone_revenue"] = spark.table(f"{db}.monthly_zone_revenue")
    return out


def run_check_unique_tripid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids occurring more than once in the taxi fact table, shown by vendor and pickup time."""
    from tripmart.plans.warehouse import fact_trips_plan
    fact = fact_trips_plan(spark, data_dir)
    return (fact.groupBy("tripid", "vendorid", "pickup_datetime")
            .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
            .select("vendorid", "pickup_datetime", "occurrences"))


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the columns the models promise to fill."""
    checks = [c for c in DECLARED_CHECKS if c.kind == "not_null"]
    models = stored_models(spark, data_dir, sorted({c.model for c in checks}))
    report = quality_report(models, read_zones(spark, data_dir), checks)
    return report.select("model", "column_name", "failures")


def run_check_zone_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged location ids with no zone, per model, column and value."""
    models = stored_models(spark, data_dir, ["stage_green", "stage_yellow", "stage_fhv"])
    zones = read_zones(spark, data_dir)
    out = None
    for name, df in models.items():
        for column in ("pickup_locationid", "dropoff_locationid"):
            one = (check_relationship(df, column, zones, "locationid")
                   .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit(name).alias("model"), F.lit(column).alias("column_name"), "value", "rows"))
            out = one if out is None else out.unionByName(one)
    return out


def run_check_payment_type_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged payment types outside 1-6 with their counts (staging turns NULL into 0)."""
    out = None
    for name, df in (("stage_green", staging.stage_green(read_feed(spark, data_dir, feeds.GREEN))),
                     ("stage_yellow", staging.stage_yellow(read_feed(spark, data_dir, feeds.YELLOW)))):
        one = (check_accepted_values(df, "payment_type", ACCEPTED_PAYMENT_TYPES)
               .groupBy(F.col("payment_type").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("model"), "value", "rows"))
        out = one if out is None else out.unionByName(one)
    return out


def run_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All declared checks with failures and status, written and read back.

    The report itself never stops; a build passes it through ``enforce``,
    which stops on a failed error-severity check.
    """
    models = stored_models(spark, data_dir, sorted({c.model for c in DECLARED_CHECKS}))
    report = quality_report(models, read_zones(spark, data_dir))
    db = new_database(spark, "quality")
    report.write.format("parquet").saveAsTable(f"{db}.quality_report")
    return spark.table(f"{db}.quality_report")


def run_check_freshness(spark: SparkSession, data_dir: str, as_of: str | None = None,
                        warn_after_hours: float = 24.0, error_after_hours: float = 48.0) -> DataFrame:
    """Newest pickup of each raw trip feed against a reference time (now by default)."""
    frames = {f.table: (read_feed(spark, data_dir, f), f.pickup) for f in feeds.FEEDS.values()}
    return check_freshness(frames, as_of, warn_after_hours, error_after_hours)
