"""Tables kept between jobs until the files that they were built from change."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import new_run_dir, shared_dir

# Builds sort what each task reads, for instance to drop repeated rows.  Small tasks hold that in memory
# however large the input is, and files open side by side spare the rows a sort by partition column.
BUILD_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}


@contextmanager
def _session_with(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """The session with other settings for a while; scans and writers take these from the session alone."""
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def files_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the names, sizes and modification times of all files below ``paths``; their contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return files.agg(F.sha2(F.concat_ws(" ", F.count(F.lit(1)), F.sum(file)), 256)).first()[0]


def stored_table(spark: SparkSession, name: str, inputs: Sequence[str], build: Callable[[], DataFrame],
                 partition_by: Sequence[str] = ()) -> DataFrame:
    """The table that ``build()`` returns, written once and read back until an input file changes.

    The table goes to a folder of its own below the shared folder.  A record
    beside it, written last, names that folder and the state of the inputs, so a
    build that stops halfway is never read.  Give a table another ``name`` when
    what it holds changes.
    """
    record = f"{shared_dir(spark)}/tripmart/stored/{name}/{files_state(spark, inputs)}"
    try:
        found = spark.read.text(record).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = None
    if found is None:
        folder = new_run_dir(spark, name)
        with _session_with(spark, BUILD_SETTINGS):
            rows = build()
            if partition_by:
                rows = rows.hint("rebalance", *partition_by)
            rows.write.partitionBy(*partition_by).parquet(folder)
        spark.createDataFrame([(folder,)], "value string").coalesce(1).write.mode("overwrite").text(record)
        found = [folder]
    return spark.read.parquet(found[0])
