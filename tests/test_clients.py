"""Joins by time on small made-up rows, and the stored summaries against exact answers."""

import bisect
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamlens.jobs import clients as jobs
from streamlens.operators import clients, timelines
from tests.compare import duck


def test_latest_before_crosses_blocks_and_ignores_the_same_second(spark):
    at = lambda rows, names: spark.createDataFrame(rows, names).withColumn("time", F.timestamp_seconds("s")).drop("s")
    rng = random.Random(2)
    facts = sorted({(rng.choice("ab"), rng.randrange(40_000)) for _ in range(30)})
    rows = [(rng.choice(["a", "b", "c", None]), rng.randrange(40_000)) for _ in range(200)] + [facts[0], facts[-1]]
    got = timelines.latest_before(at(rows, "k string, s long"), at([*((k, s, f"{k}{s}") for k, s in facts), (None, 5, "x")], "k string, s long, note string"), ["k"], block_s=1000)
    want = [(k, s, max((t for j, t in facts if j == k and t < s), default=None)) for k, s in rows]
    key = lambda r: str(r)
    assert sorted(((r.k, int(r.time.timestamp()), r.latest and int(r.latest.time.timestamp())) for r in got.collect()), key=key) == sorted(want, key=key)
    assert all(r.latest.note == f"{r.k}{int(r.latest.time.timestamp())}" for r in got.collect() if r.latest)


def test_spans_merge_across_blocks_and_hold_their_rows(spark):
    rng = random.Random(4)
    spans = [("s", a := rng.randrange(3000), a + rng.randrange(1, 60), 1) for _ in range(90)] + [("s", 100, 900, 1), ("t", 5, 9, 1), ("t", 9, 12, 1)]
    merged = timelines.merge_spans(spark.createDataFrame(spans, "k string, start long, end long, n long"), ["k"], 50).collect()
    for k in "st":
        covered = {x for j, a, b, _ in spans if j == k for x in range(a, b)}
        own = sorted((r.start, r.end) for r in merged if r.k == k)
        assert {x for a, b in own for x in range(a, b)} == covered and all(b < c for (_, b), (c, _) in zip(own, own[1:]))
    assert sum(r.n for r in merged) == len(spans)
    rows = [(rng.choice("stu"), x) for x in range(0, 3100, 7)]
    held = timelines.join_spans(spark.createDataFrame(rows, "k string, x long"), spark.createDataFrame(merged), ["k"], "x", 40)
    assert sorted((r.k, r.x, r.start) for r in held.collect()) == sorted((k, x, r.start) for k, x in rows for r in merged if r.k == k and r.start <= x < r.end)


def test_page_paths_cross_blocks_and_shuffle_requests_once(spark):
    rng = random.Random(6)
    seen = sorted({(rng.choice("ab"), rng.randrange(60_000), rng.choice("xyz")) for _ in range(150)})
    log = spark.createDataFrame([(ip, f"2026-03-02 {s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}", p) for ip, s, p in seen * 2], "ip string, timestamp string, endpoint string")
    want, views, last = Counter(), [], None
    for ip, s, p in seen:
        if last is None or last[0] != ip or s - last[1] >= 1800:
            views = []
        if views[-1:] != [p]:
            views.append(p)
            if len(views) > 2:
                want[tuple(views[-3:])] += 1
        last = ip, s
    for block_s in (500, 5_000, 86_400):
        assert {tuple(r)[:3]: r.occurrences for r in clients.page_paths(log, 1800, block_s).collect()} == want
    # Requests meet no join: what a join would add is another copy of each in every shuffle.
    plan = clients.page_paths(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_returning_clients_from_daily_sketches(spark, sf):
    days = duck(sf).sql(f"SELECT CAST(time AS DATE) AS d, list(DISTINCT ip) FROM ({jobs.TIMED_SQL}) WHERE ip IS NOT NULL GROUP BY d ORDER BY d").fetchall()
    own = {d: set(ips) for d, ips in days}
    got = {r.date: r for r in jobs.returning_clients(spark, sf).collect()}
    assert got.keys() == own.keys()
    for i, (d, ips) in enumerate(own.items()):
        following = [*own.values()][i + 1] if i + 1 < len(own) else set()
        assert math.isclose(got[d].clients, len(ips), rel_tol=0.05)
        assert abs(got[d].returned - len(ips & following)) <= 0.05 * len(ips | following)


def test_latency_history_from_minute_sketches(spark, sf):
    latencies = {}
    for hour, day, ms in duck(sf).sql(f"SELECT date_trunc('hour', time), date_trunc('day', time), latency FROM ({jobs.TIMED_SQL}) WHERE latency IS NOT NULL").fetchall():
        for key in (("hour", hour), ("day", day), ("all", None)):
            latencies.setdefault(key, []).append(ms)
    got = jobs.latency_percentile_history(spark, sf).collect()
    assert len(got) == len(latencies)
    for r in got:
        own = sorted(latencies[r.span, None if r.span == "all" else r.start])
        assert r.n == len(own)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            first, last = bisect.bisect_left(own, value) + 1, bisect.bisect_right(own, value)
            wanted, slack = math.ceil(q * r.n), 0.005 * r.n + 1
            assert first <= last and first - slack <= wanted <= last + slack


def test_sketches_of_an_empty_log(spark):
    log = spark.createDataFrame([("1.1.1.1", "n/a", 5), (None, None, None)], "ip string, timestamp string, latency int")
    assert clients.returning_clients(clients.daily_client_sketches(log)).isEmpty()
    assert clients.latency_history(clients.minute_latency_sketches(log)).isEmpty()
