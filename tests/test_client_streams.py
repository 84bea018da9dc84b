"""Streams that follow single clients, on made-up requests in a few arrival files."""

import os

from streamlens.sources import streams as src
from streamlens.streaming import jobs as sj
from streamlens.streaming.runner import await_completion
from tests.replay import AVAILABLE_NOW, arrivals

SCHEMA = "ip string, timestamp string, method string, endpoint string, status_code string, latency int, batch_no int"


def requests(spark, scratch, rows):
    """A stream of (ip, time of day, status, file) on one endpoint."""
    full = [(ip, f"2026-03-02 {t}", "GET", "/a", status, 1, k) for ip, t, status, k in rows]
    path = arrivals(spark, full, SCHEMA, os.path.join(scratch, "in"), "parquet")
    schema = spark.createDataFrame([], SCHEMA).schema
    return lambda: src.parquet_dir_stream(spark, path, schema, 1)


def paths(scratch):
    return os.path.join(scratch, "out"), os.path.join(scratch, "ck")


def clock(rows):
    return sorted(tuple(v.strftime("%H:%M:%S") if hasattr(v, "strftime") else v for v in r) for r in rows)


def test_closed_sessions_of_odd_rows(spark, scratch):
    log = requests(spark, scratch, [
        *[("a", "09:00:00", "200", 0)] * 2, ("a", "09:30:00", None, 0), ("", "09:01:00", "200", 0),
        (None, "09:00:00", "200", 0), ("a", "25:00:00", "200", 0), ("a", None, "200", 0), ("b", "12:00:00", "200", 1)])
    out, ck = paths(scratch)
    await_completion(sj.client_sessions_stream(log(), out, ck, trigger=AVAILABLE_NOW, state_partitions=2), 300)
    closed = spark.read.parquet(out)
    assert closed.dtypes == [("ip", "string"), ("start", "timestamp"), ("end", "timestamp"), ("requests", "bigint"), ("active_seconds", "bigint")]
    assert clock(closed.collect()) == [("", "09:01:00", "09:31:00", 1, 0), ("a", "09:00:00", "10:00:00", 3, 1800)]


def test_session_state_holds_bounds_and_count_only(spark, scratch):
    log = requests(spark, scratch, [("a", "09:00:00", "200", 0), ("a", "09:05:00", "200", 0)])
    out, ck = paths(scratch)
    await_completion(sj.client_sessions_stream(log(), out, ck, trigger=AVAILABLE_NOW, state_partitions=2), 300)
    state = spark.read.format("statestore").load(ck)
    assert set(state.select("value.*").columns) == {"ip", "session_window", "count"}
