import math

from pyspark.sql import functions as F

from streamlens.operators import request_log as rl

SCHEMA = ("ip string, timestamp string, method string, endpoint string, status_code string, "
          "latency int, batch_no int")
# Made-up structured log rows for the test, with repeats, NULLs and bad times.
ROWS = [
    ("1.1.1.1", "2026-03-02 04:15:01", "GET", "/users", "400", 9, 0),
    ("1.1.1.1", "2026-03-03T04:15:59", "GET", "/users", "400", 100, 0),
    ("1.1.1.1", "2026-03-03T04:15:59", "GET", "/users", "400", 100, 0),
    ("2.2.2.2", "2026-03-02 04:15:30", "get", "/users/", "200", None, 1),
    (None, "2026-03-02 04:16:00", None, "/users", "500", 61, 1),
    ("3.3.3.3", "n/a", "POST", "/users", "400", 5, 2),
    ("3.3.3.3", None, "POST", "/users", None, None, 2),
]


def _log(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_ips_by_minute(spark):
    rows = rl.ips_by_minute(_log(spark)).collect()
    assert [(r.hour, r.minute, r.ip_list, r.ip_count, r.distinct_ip_count) for r in rows] == [
        (4, 15, ["1.1.1.1", "2.2.2.2"], 4, 2),
        (4, 16, [], 0, 0),
    ]


def test_ips_by_minute_sql_matches_dataframe(spark):
    a = [tuple(r) for r in rl.ips_by_minute(_log(spark)).collect()]
    b = [tuple(r) for r in rl.ips_by_minute_sql(_log(spark), "t_ips").collect()]
    assert a == b


def test_latency_stats_numeric_and_null_groups(spark):
    rows = {(r.method, r.endpoint): r for r in rl.latency_stats(_log(spark)).collect()}
    g = rows[("GET", "/users")]
    assert (g.max_latency, g.min_latency) == (100, 9)
    assert math.isclose(g.mean_latency, 209 / 3)
    assert rows[("get", "/users/")].max_latency is None
    assert rows[(None, "/users")].max_latency == 61
    sql = {(r.method, r.endpoint): tuple(r) for r in rl.latency_stats_sql(_log(spark), "t_lat").collect()}
    assert sql == {k: tuple(v) for k, v in rows.items()}


def test_filter_and_seconds(spark):
    kept = rl.filter_status_endpoint(_log(spark)).collect()
    assert len(kept) == 4
    secs = rl.with_latency_seconds(_log(spark)).where(F.col("latency") == 61).first()
    assert secs.latency_sec == 0.061


def test_endpoint_status_classes(spark):
    rows = {r.endpoint: r for r in rl.endpoint_status_classes(_log(spark)).collect()}
    u = rows["/users"]
    assert (u.total, u.s2xx, u.s4xx, u.s5xx) == (6, 0, 4, 1)
    assert math.isclose(u.error_share, 5 / 6)


def test_parse_csv_lines(spark):
    lines = spark.createDataFrame(
        [("1.1.1.1,2026-03-02 04:15:01,GET,/users,400,9",), (",,,,,",), ("a,b,c",),
         ("1,2,3,4,5,x",), ("1,2,3,4,5,6,7",)], "value string")
    rows = rl.parse_csv_lines(lines).collect()
    assert rows[0].latency == 9 and not rows[0].malformed
    assert rows[1].ip is None and rows[1].latency is None and not rows[1].malformed
    assert [r.malformed for r in rows[2:]] == [True, True, True]
    assert rows[3].ip is None


def test_approx_distinct_is_exact_on_small_sets(spark):
    rows = [(f"10.0.{i // 256}.{i % 256}", "2026-03-02 04:15:01", "GET", "/", "200", 1, 0)
            for i in range(97)] * 3
    got = rl.approx_distinct_ips_by_minute(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.approx_distinct_ips, r.requests) for r in got] == [(97, 291)]


def test_approx_distinct_within_five_percent(spark):
    n = 20000
    df = spark.range(n).select(
        F.concat(F.lit("10."), (F.col("id") % 251).cast("string"), F.lit("."),
                 (F.col("id") / 251).cast("int").cast("string")).alias("ip"),
        F.lit("2026-03-02 04:15:01").alias("timestamp"))
    est = rl.approx_distinct_ips_by_minute(df).first().approx_distinct_ips
    assert abs(est - n) <= 0.05 * n


def test_approx_percentiles_rank_bound(spark):
    values = [(i * 7919) % 1000 for i in range(1000)]
    df = spark.createDataFrame([("/a", v) for v in values], "endpoint string, latency int")
    r = rl.approx_latency_percentiles(df).first()
    ordered = sorted(values)
    n = len(values)
    for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_client_sessions_break_on_gap_and_span_minutes(spark):
    rows = [
        ("9.9.9.9", "2026-03-02 00:00:10", "GET", "/", "200", 1, 0),
        ("9.9.9.9", "2026-03-02 00:00:50", "GET", "/", "200", 1, 0),
        ("9.9.9.9", "2026-03-02 00:29:49", "GET", "/", "200", 1, 0),
        ("9.9.9.9", "2026-03-02 00:59:49", "GET", "/", "200", 1, 0),
        ("9.9.9.9", "2026-03-02 01:29:48", "GET", "/", "200", 1, 1),
        ("8.8.8.8", "2026-03-02 00:00:00", "GET", "/", "200", 1, 1),
        ("8.8.8.8", "bad", "GET", "/", "200", 1, 1),
        (None, "2026-03-02 00:00:00", "GET", "/", "200", 1, 1),
    ]
    got = sorted((r.ip, r.session_start.strftime("%H:%M:%S"), r.session_end.strftime("%H:%M:%S"),
                  r.requests, r.active_seconds)
                 for r in rl.client_sessions(spark.createDataFrame(rows, SCHEMA), 1800).collect())
    assert got == [
        ("8.8.8.8", "00:00:00", "00:30:00", 1, 0),
        ("9.9.9.9", "00:00:10", "00:59:49", 3, 1779),
        ("9.9.9.9", "00:59:49", "01:59:48", 2, 1799),
    ]
