"""Service log jobs: ragged JSON action records, substring scans and token counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.nested import is_json_object
from tripmart.session import new_run_dir
from tripmart.sources.tables import read_table

# Action records carry a user, an action and sometimes an amount; other keys are ignored.
ACTION_SCHEMA = "struct<user: string, action: string, amount: double>"


def parse_ragged_log(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split log lines into typed action records and the lines set aside as not a JSON object."""
    ok = is_json_object("line")
    parsed = (log.filter(ok)
              .select("line_no", F.from_json("line", ACTION_SCHEMA).alias("r"))
              .select("line_no", "r.user", "r.action", "r.amount"))
    rejected = log.filter(~ok | ok.isNull())
    return parsed, rejected


def scan_log_lines(log: DataFrame, needle: str = "ERROR") -> DataFrame:
    """Lines containing ``needle`` (case-sensitive), unchanged."""
    return log.filter(F.col("line").contains(needle)).select("line_no", "line")


def word_count(df: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences of every whitespace-separated token (case and punctuation kept)."""
    tokens = df.select(F.explode(F.split(F.col(column), r"\s+")).alias("word"))
    return tokens.filter(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def run_parse_ragged_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed action records of the service log; other lines are written to a quarantine folder."""
    parsed, rejected = parse_ragged_log(read_table(spark, data_dir, "service_log"))
    rejected.write.mode("errorifexists").parquet(new_run_dir(spark, "service_log_rejected"))
    return parsed


def run_scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service log lines holding ERROR."""
    return scan_log_lines(read_table(spark, data_dir, "service_log"))


def run_word_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts over the whole service log."""
    return word_count(read_table(spark, data_dir, "service_log"))
