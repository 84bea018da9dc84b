import os

from streamlens.jobs import logs
from streamlens.plans import physical_plan, uses
from streamlens.sources import catalog


def test_missing_fields_are_reported_beside_the_log(spark, scratch):
    path, report = os.path.join(scratch, "log.csv"), os.path.join(scratch, "missing")
    with open(path, "w") as fh:
        fh.write("1.1.1.1,2026-03-02 00:00:01,GET,/users,200,61\n,2026-03-02 00:00:01,GET,,404,\n")
    assert logs.access_log_files(spark, path, report).count() == 2
    assert spark.read.json(report).select("rows", "null_ip", "null_endpoint", "null_method").first() == (2, 1, 1, 0)


def test_raw_log_report_counts_lines_and_sets_bad_ones_aside(spark, scratch):
    path, out = os.path.join(scratch, "raw.txt"), os.path.join(scratch, "report")
    line = '1.1.1.1 | [2/Mar/2026:10:00:00] | "GET /a HTTP/1.1" | 200\n'
    with open(path, "w") as fh:
        fh.write(line * 3 + "broken\n" * 2 + "\n")
    assert logs.raw_log_ip_report_files(spark, path, out).collect() == [("200", "GET", "1.1.1.1", 3)]
    assert sorted(spark.read.parquet(f"{out}/quarantine").collect()) == [("", 1), ("broken", 2)]
    assert spark.read.parquet(f"{out}/totals").collect() == [(6, 3)]


def test_bucketed_tables_join_without_exchange(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sl_test")
    a = spark.range(200).selectExpr("id AS uid", "id % 7 AS x")
    b = spark.range(100).selectExpr("id AS uid", "cast(id AS string) AS login")
    catalog.write_bucketed_table(a, "sl_test.a_b", "uid", 8)
    catalog.write_bucketed_table(b, "sl_test.b_b", "uid", 8)
    with catalog.cached(spark, "sl_test.a_b", "sl_test.b_b"):
        joined = spark.table("sl_test.a_b").hint("merge").join(spark.table("SL_TEST.B_B"), "uid")
        plan = physical_plan(joined)
        assert uses(plan, "SortMergeJoin") and not uses(plan, "Exchange")
        assert joined.count() == 100
    assert not spark.catalog.isCached("sl_test.a_b")
    files_per_bucket = [f for f in os.listdir(
        spark.sql("DESCRIBE FORMATTED sl_test.a_b").where("col_name = 'Location'")
        .first().data_type.removeprefix("file:")) if f.startswith("part-")]
    assert len(files_per_bucket) == 8


def test_read_through_cache_releases(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS sl_test")
    catalog.save_table(spark.range(10).toDF("id"), "sl_test.c")
    df = catalog.read_through_cache(spark, "sl_test.c")
    assert not spark.catalog.isCached("sl_test.c")
    assert sorted(r.id for r in df.collect()) == list(range(10))
