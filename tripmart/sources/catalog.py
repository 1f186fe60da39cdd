"""Catalog tables: named tables over files, created if missing, replaced or appended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripmart import session as S


def job_database(spark: SparkSession, job: str) -> str:
    """A fresh database for one job run; its tables live below the shared folder."""
    return S.new_database(spark, job)


def materialize_table(df: DataFrame, table: str, mode: str = "overwrite",
                      partition_by: Sequence[str] = (), fmt: str = "parquet") -> DataFrame:
    """Create or replace (or append to) a table from a query and return it read back.

    Reading the written table back cuts the lineage, so later steps start from
    stored files instead of recomputing the whole plan.
    """
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def ensure_table(spark: SparkSession, table: str, schema: T.StructType,
                 comments: dict | None = None, partition_by: Sequence[str] = (),
                 fmt: str = "parquet") -> bool:
    """Create an empty typed table with column comments unless it exists. Returns True if created."""
    if spark.catalog.tableExists(table):
        return False
    comments = comments or {}
    cols = []
    for field in schema.fields:
        comment = comments.get(field.name, field.name).replace("'", "\\'")
        cols.append(f"`{field.name}` {field.dataType.simpleString()} COMMENT '{comment}'")
    ddl = f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING {fmt}"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    spark.sql(ddl)
    return True


def external_table(spark: SparkSession, table: str, path: str, fmt: str = "parquet",
                   schema: T.StructType | None = None, options: dict | None = None) -> DataFrame:
    """Name files left in place as a table; nothing is copied.  An existing table is never replaced."""
    if spark.catalog.tableExists(table):
        raise ValueError(f"table {table} already exists")
    spark.catalog.createTable(table, path=path, source=fmt, schema=schema, **(options or {}))
    return spark.table(table)


def sql_view(df: DataFrame, name: str) -> str:
    """Name a query so that SQL can use it."""
    df.createOrReplaceTempView(name)
    return name


def describe_columns(spark: SparkSession, table: str) -> list[tuple[str, str, str]]:
    """(column, Spark type name, comment) of a catalog table, in table order."""
    return [(c.name, c.dataType, c.description) for c in spark.catalog.listColumns(table)]


OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def overwrite_partitions(rows: DataFrame, table: str) -> None:
    """Replace just the partitions that ``rows`` hold, whatever the session's setting; others stay as written.

    ``rows`` must not read the table itself; checkpoint them first if they come from it.
    """
    session = rows.sparkSession
    before = session.conf.get(OVERWRITE_MODE)
    # The table writer takes the mode from the session alone.
    session.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        rows.select(*session.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        session.conf.set(OVERWRITE_MODE, before)


def drop_partition(spark: SparkSession, table: str, column: str, value: str | None) -> None:
    """Drop one partition with its rows, if it exists."""
    text = "null" if value is None else "'" + value.replace("'", "\\'") + "'"
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = {text})")
