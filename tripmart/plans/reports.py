"""The batch revenue report over raw green and yellow trips."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmart import feeds
from tripmart.plans import marts
from tripmart.session import new_run_dir
from tripmart.sources.files import export_table
from tripmart.sources.tables import table_path


def write_revenue_report(spark: SparkSession, green_path: str, yellow_path: str, output: str,
                         export_format: str | None = None, export_path: str | None = None) -> DataFrame:
    """Read both feeds, build the report and write it as one Parquet file; optionally export it too.

    The single output file comes from a final ``repartition(1)``: the
    aggregation itself still runs at full parallelism.
    """
    green = spark.read.schema(feeds.GREEN.schema_with_filename).parquet(green_path)
    yellow = spark.read.schema(feeds.YELLOW.schema_with_filename).parquet(yellow_path)
    report = marts.monthly_revenue_report(green, yellow)
    report.repartition(1).write.mode("errorifexists").parquet(output)
    written = spark.read.parquet(output)
    if export_format:
        export_table(written, export_path or f"{output}_{export_format}", fmt=export_format)
    return written


def monthly_revenue_report_job(spark: SparkSession, data_dir: str, output: str | None = None,
                               export_format: str | None = None) -> DataFrame:
    """The report over the feeds of a data folder, written to a fresh folder unless one is given."""
    target = output or new_run_dir(spark, "monthly_revenue_report")
    return write_revenue_report(spark, table_path(data_dir, feeds.GREEN.table),
                                table_path(data_dir, feeds.YELLOW.table), target, export_format)


def main(argv: list[str] | None = None) -> None:
    """``python -m tripmart.plans.reports --input_green G --input_yellow Y --output O``"""
    parser = argparse.ArgumentParser(description="Monthly revenue report over raw trips")
    parser.add_argument("--input_green", required=True)
    parser.add_argument("--input_yellow", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--export_format", choices=["csv", "json"], default=None)
    args = parser.parse_args(argv)
    from tripmart.session import build_session
    spark = build_session()
    write_revenue_report(spark, args.input_green, args.input_yellow, args.output, args.export_format)


if __name__ == "__main__":
    main()
