"""Strategy-bearing jobs: their plans, and answers that SQL cannot state exactly."""

import math
import os

import pytest

from streamlens.jobs import joins, logs
from streamlens.operators import request_log as rl
from streamlens.plans import count_nodes, physical_plan, uses
from tests.compare import duck


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_join_broadcast_moves_only_the_catalog(spark, sf):
    plan = physical_plan(joins.join_broadcast(spark, sf))
    assert uses(plan, "BroadcastHashJoin")
    assert count_nodes(plan, "Exchange") == 0
    assert "ReadSchema: struct<endpoint:string,service:string,tier:int>" in plan


def test_join_sort_merge_never_broadcasts(spark, sf):
    plan = physical_plan(joins.join_sort_merge(spark, sf))
    assert uses(plan, "SortMergeJoin") and not uses(plan, "Broadcast")
    assert count_nodes(plan, "Exchange") == 2


def test_sink_bucketed_records_bucket_spec(spark, sf):
    joins.sink_bucketed(spark, sf, "streamlens.accounts_spec_check")
    joins.sink_bucketed(spark, sf, "streamlens.accounts_spec_check")
    info = {r.col_name: r.data_type for r in
            spark.sql("DESCRIBE FORMATTED streamlens.accounts_spec_check").collect()}
    assert info["Num Buckets"] == "8"
    assert info["Bucket Columns"] == "[`uid`]" and info["Sort Columns"] == "[`uid`]"
    assert info["Provider"] == "parquet"
    assert spark.table("streamlens.accounts_spec_check").count() == \
        spark.read.parquet(f"{sf}/accounts.parquet").count()


def test_latency_stats_sql_form_equals_dataframe_form(spark, sf):
    log = spark.read.parquet(f"{sf}/request_log.parquet")
    a = sorted((tuple(r) for r in rl.latency_stats(log).collect()), key=repr)
    b = sorted((tuple(r) for r in rl.latency_stats_sql(log, "latency_view").collect()), key=repr)
    assert a == b


def test_approx_distinct_ips_against_exact(spark, sf):
    got = {(r.hour, r.minute): (r.approx_distinct_ips, r.requests)
           for r in logs.approx_distinct_ips_by_minute(spark, sf).collect()}
    exact = {(r[0], r[1]): (r[4], r[5]) for r in duck(sf).sql(
        logs.LOG_IPS_BY_MINUTE_SQL.replace(
            "CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ip_count",
            "CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ip_count, count(*) AS requests")
    ).fetchall()}
    assert got.keys() == exact.keys()
    for k, (est, requests) in got.items():
        true, true_requests = exact[k]
        assert requests == true_requests
        if true < 100:
            assert est == true, k
        else:
            assert abs(est - true) <= 0.05 * true, k


def test_approx_percentiles_rank_tolerance(spark, sf):
    got = {r.endpoint: r for r in logs.approx_latency_percentiles(spark, sf).collect()}
    values = {}
    for endpoint, latency in duck(sf).sql(
            "SELECT endpoint, latency FROM request_log WHERE latency IS NOT NULL").fetchall():
        values.setdefault(endpoint, []).append(latency)
    assert got.keys() == values.keys()
    for endpoint, r in got.items():
        ordered = sorted(values[endpoint])
        n = len(ordered)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1, endpoint


def test_scan_inline_labels_every_class(spark, sf):
    rows = {r.status_class: (r.meaning, r.requests) for r in joins.scan_inline(spark, sf).collect()}
    total = spark.read.parquet(f"{sf}/request_log.parquet").count()
    assert sum(n for _, n in rows.values()) == total
    assert rows["2"][0] == "success" and rows["4"][0] == "client error"


def test_no_job_plan_evaluates_python(spark, data_root):
    from streamlens.__main__ import available_jobs

    small = os.path.join(data_root, "sf0.001")
    for name, job in sorted(available_jobs().items()):
        plan = physical_plan(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
