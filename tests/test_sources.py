"""Readers and writers: round trips through fresh folders, sizes, partitions and catalog tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.plans import storage
from tripmart.session import new_database, new_run_dir
from tripmart.sources import catalog, files
from tripmart.sources.pages import read_paginated, run_starts, table_fetch
from tripmart.sources.tables import read_feed


@pytest.fixture(scope="module")
def green(spark, sf_tiny):
    return read_feed(spark, sf_tiny, feeds.GREEN)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_typed_csv_round_trip(spark, green):
    path = new_run_dir(spark, "csv")
    files.export_table(green.drop("filename"), path, fmt="csv", timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
    back = files.read_csv_typed(spark, path, feeds.GREEN.schema)
    assert _same(back.select(feeds.GREEN.column_names), green.select(feeds.GREEN.column_names))


def test_gzip_csv_and_string_and_inferred_reads(spark, green):
    path = new_run_dir(spark, "csv_gz")
    files.export_table(green.drop("filename"), path, fmt="csv", compression="gzip")
    assert any(n.endswith(".csv.gz") for n in os.listdir(path.replace("file:", "")))
    assert files.read_csv_strings(spark, path).count() == green.count()
    assert set(files.read_csv_strings(spark, path).dtypes) == {(c, "string") for c in feeds.GREEN.column_names}
    inferred = dict(files.read_csv_inferred(spark, path, ratio=1.0).dtypes)
    assert inferred["fare_amount"] == "double"


def test_source_file_column(spark, green):
    path = new_run_dir(spark, "pq")
    files.write_parquet(green, path)
    names = files.with_source_file(spark.read.parquet(path)).select("filename").distinct().collect()
    assert all(r.filename.endswith(".parquet") for r in names)


def test_write_fails_on_existing_path_unless_overwrite(spark, green):
    path = new_run_dir(spark, "pq_mode")
    files.write_parquet(green, path)
    with pytest.raises(Exception):
        files.write_parquet(green, path)
    files.write_parquet(green.limit(5), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5


def test_sized_write_gives_the_file_count(spark, green):
    path = new_run_dir(spark, "sized")
    files.write_sized(green, path, 4)
    parts = [n for n in os.listdir(path.replace("file:", "")) if n.startswith("part-")]
    assert len(parts) == 4
    assert spark.read.parquet(path).count() == green.count()


def test_month_partitions_from_file_name(spark, sf_tiny, duck_small):
    out = storage.run_csv_to_parquet_by_month(spark, sf_tiny)
    raw = read_feed(spark, sf_tiny, feeds.GREEN)
    assert out.count() == raw.count()
    bad = out.filter(F.format_string("%04d-%02d", "year", "month") != F.regexp_extract("filename", r"(\d{4}-\d{2})", 1))
    assert bad.count() == 0


def test_day_partitions_prune_a_range_scan(spark, sf_tiny):
    table = storage.run_partition_trips_by_day(spark, sf_tiny)
    scan = storage.day_range_scan(table, "tpep_pickup_datetime", "2019-03-01", "2019-03-16")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    raw = read_feed(spark, sf_tiny, feeds.YELLOW)
    want = raw.filter((F.col("tpep_pickup_datetime") >= "2019-03-01") & (F.col("tpep_pickup_datetime") < "2019-03-16"))
    assert scan.count() == want.count()
    assert table.count() == raw.count()


def test_partition_stats_count_every_row(spark, sf_tiny):
    stats = storage.run_partition_stats(spark, sf_tiny)
    assert stats.agg(F.sum("total_rows")).first()[0] == read_feed(spark, sf_tiny, feeds.YELLOW).count()
    assert stats.filter(~F.col("partition_id").rlike(r"^(\d{8}|__NULL__)$")).count() == 0


def test_external_table_reads_files_in_place(spark, sf_tiny):
    out = storage.run_external_yellow_table(spark, sf_tiny)
    assert _same(out, read_feed(spark, sf_tiny, feeds.YELLOW))


def test_ensure_table_keeps_existing_rows(spark):
    db = new_database(spark, "test_ensure")
    schema = feeds.FHV.schema
    assert catalog.ensure_table(spark, f"{db}.t", schema, {"SR_Flag": "shared ride"})
    spark.sql(f"INSERT INTO {db}.t SELECT 'B1', NULL, NULL, 1, 2, NULL, NULL")
    assert not catalog.ensure_table(spark, f"{db}.t", schema)
    assert spark.table(f"{db}.t").count() == 1
    comments = {c: d for c, _, d in catalog.describe_columns(spark, f"{db}.t")}
    assert comments["SR_Flag"] == "shared ride"


def test_seed_keeps_na_strings(spark, sf_tiny):
    seed = storage.run_load_zone_seed(spark, sf_tiny)
    names = {r.zone for r in seed.collect()}
    assert "NA" in names and seed.filter(F.col("zone").isNull()).count() == 0


def test_coerce_int_columns_edge_values(spark):
    # Made-up values of drifting files: text, decimals, junk, NULL and NaN.
    a = spark.createDataFrame([("7",), ("2.7",), ("x",), (None,), ("-3.9",)], "v string")
    b = spark.createDataFrame([(float("nan"),), (5.5,)], "v double")
    out = storage.coerce_int_columns([a, b], ["v", "absent"]).collect()
    assert [r.v for r in out] == [7, 2, 0, 0, -3, 0, 5]


def test_paginated_reader_stops_each_run_at_its_empty_page(spark):
    # Made-up pages: two runs, each ending with an empty array, and a stray page after a gap.
    pages = spark.createDataFrame(
        [(1, '[{"a":1}]'), (2, '[{"a":2},{"a":3}]'), (3, "[]"), (4, '[{"a":4}]'), (5, "[]"),
         (9, '[{"a":9}]'), (10, "[]")], "api_page long, body string")
    out = read_paginated(spark, table_fetch(pages), run_starts(pages), new_run_dir(spark, "pages"), wave=2)
    assert sorted(r.api_page for r in out.collect()) == [1, 2, 4, 9]


def test_json_array_and_text_scan(spark):
    path = new_run_dir(spark, "json_doc")
    os.makedirs(path.replace("file:", ""), exist_ok=True)
    # Made-up pretty-printed JSON array and log text for the readers.
    with open(path.replace("file:", "") + "/doc.json", "w") as fh:
        fh.write('[\n  {"brand": "A", "price": 1.5},\n  {"brand": null, "price": 2}\n]\n')
    rows = files.read_json(spark, path + "/doc.json", schema="brand string, price double").collect()
    assert [(r.brand, r.price) for r in rows] == [("A", 1.5), (None, 2.0)]
    with open(path.replace("file:", "") + "/log.txt", "w") as fh:
        fh.write("ok line\nERROR one\nerror two\n")
    assert [r.value for r in files.scan_text(spark, path + "/log.txt", "ERROR").collect()] == ["ERROR one"]


def test_sql_view_names_a_query(spark, green):
    catalog.sql_view(green, "green_view")
    assert spark.sql("SELECT count(*) FROM green_view").first()[0] == green.count()


def test_paginated_reader_with_a_function_fetch(spark):
    from tripmart.sources.pages import function_fetch
    # Made-up API: pages 1-4 hold one record each, page 5 is the empty last page, nothing after.
    def get_page(n):
        return "[]" if n == 5 else (f'[{{"n": {n}}}]' if n < 5 else None)

    starts = spark.createDataFrame([(1,)], "api_page long")
    out = read_paginated(spark, function_fetch(get_page), starts, new_run_dir(spark, "fn_pages"), wave=3)
    assert sorted(r.api_page for r in out.collect()) == [1, 2, 3, 4]


def test_paginated_reader_reads_overlapping_waves_once(spark):
    # Made-up pages: runs 1-3 and 4-6 (3 and 6 empty); a wave of 4 from page 1 reaches into the second run.
    pages = spark.createDataFrame(
        [(1, '[{"a":1}]'), (2, '[{"a":2}]'), (3, "[]"), (4, '[{"a":4}]'), (5, '[{"a":5}]'), (6, "[]")],
        "api_page long, body string")
    out = read_paginated(spark, table_fetch(pages), run_starts(pages), new_run_dir(spark, "pages_overlap"), wave=4)
    assert sorted(r.api_page for r in out.collect()) == [1, 2, 4, 5]


def test_revenue_report_writes_one_file_and_exports(spark, sf_tiny):
    from tripmart.plans.reports import write_revenue_report
    out = new_run_dir(spark, "report")
    written = write_revenue_report(spark, f"{sf_tiny}/green_trips.parquet", f"{sf_tiny}/yellow_trips.parquet",
                                   out, export_format="csv")
    parts = [n for n in os.listdir(out.replace("file:", "")) if n.startswith("part-")]
    assert len(parts) == 1
    exported = spark.read.options(header=True).csv(f"{out}_csv")
    assert exported.count() == written.count() > 0
