"""Jobs over the ``request_log`` table that follow clients and services through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs import table
from streamlens.jobs.logs import RAW_FIELDS_SQL, TIMED_SQL
from streamlens.operators import clients
from streamlens.operators.access_log import parse_access_log
from streamlens.session import scratch_path


def error_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each server error with the client's last success before it, to tell outages from lone failures."""
    return clients.last_success_before_errors(table(spark, data_dir, "request_log"))


ERROR_LAST_SUCCESS_SQL = f"""
WITH t AS ({TIMED_SQL}), s AS (
  SELECT ip, time, min(endpoint) AS endpoint FROM t WHERE status_code LIKE '2%' GROUP BY ip, time
)
SELECT e.ip, e.endpoint, e.status_code, e.time AS failed_at, s.time AS last_success_at,
       s.endpoint AS last_success_endpoint, CAST(epoch(e.time) - epoch(s.time) AS BIGINT) AS seconds_since
FROM (SELECT * FROM t WHERE status_code LIKE '5%' AND ip IS NOT NULL) e
ASOF LEFT JOIN s ON e.ip = s.ip AND e.time > s.time
"""


def service_slow_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each service was slow, and how many requests and clients that hit."""
    return clients.service_slow_spells(table(spark, data_dir, "request_log"), table(spark, data_dir, "endpoint_catalog"))


SERVICE_SLOW_SPELLS_SQL = f"""
WITH t AS (SELECT service, ip, latency, epoch_ms(time) AS ms FROM ({TIMED_SQL}) JOIN endpoint_catalog USING (endpoint)),
s AS (SELECT service, ms AS a, ms + latency AS b FROM t WHERE latency >= 1000),
o AS (
  SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY service ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS opens FROM s
), n AS (SELECT *, sum(opens) OVER (PARTITION BY service ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS i FROM o),
spells AS (SELECT service, min(a) AS a, max(b) AS b, count(*) AS slow_requests FROM n GROUP BY service, i)
SELECT service, make_timestamp(a * 1000) AS start, make_timestamp(b * 1000) AS "end", slow_requests,
       count(*) AS requests, count(DISTINCT ip) AS clients
FROM spells JOIN t USING (service) WHERE ms >= a AND ms < b GROUP BY service, a, b, slow_requests
"""


def page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commonest ways through the site: three pages viewed in a row."""
    return clients.page_paths(table(spark, data_dir, "request_log"))


PAGE_PATHS_SQL = f"""
WITH v AS (
  SELECT DISTINCT ip, time, regexp_replace(string_split(endpoint, '?')[1], '/$', '') AS page
  FROM ({TIMED_SQL}) WHERE ip IS NOT NULL AND endpoint IS NOT NULL
), g AS (
  SELECT *, coalesce(epoch(time) - epoch(lag(time) OVER w) >= 1800, true) AS opens, lag(page) OVER w AS before
  FROM v WINDOW w AS (PARTITION BY ip ORDER BY time, page)
), n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY ip ORDER BY time, page ROWS UNBOUNDED PRECEDING) AS session FROM g),
p AS (
  SELECT ip, lag(page, 2) OVER w AS page_1, lag(page) OVER w AS page_2, page AS page_3
  FROM n WHERE opens OR page <> before WINDOW w AS (PARTITION BY ip, session ORDER BY time, page)
)
SELECT page_1, page_2, page_3, count(*) AS occurrences, count(DISTINCT ip) AS clients, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM p WHERE page_1 IS NOT NULL GROUP BY ALL
"""


def service_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per endpoint, service, tier and in total."""
    return clients.service_usage(table(spark, data_dir, "request_log"), table(spark, data_dir, "endpoint_catalog"))


SERVICE_USAGE_ROLLUP_SQL = """
WITH m AS (SELECT endpoint, service, tier, ip FROM request_log JOIN endpoint_catalog USING (endpoint))
SELECT 'endpoint' AS level, endpoint AS name, count(*) AS requests, count(DISTINCT ip) AS clients FROM m GROUP BY endpoint
UNION ALL SELECT 'service', service, count(*), count(DISTINCT ip) FROM m GROUP BY service
UNION ALL SELECT 'tier', CAST(tier AS VARCHAR), count(*), count(DISTINCT ip) FROM m GROUP BY tier
UNION ALL SELECT 'total', 'all', count(*), count(DISTINCT ip) FROM m HAVING count(*) > 0
"""


def returning_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per day and how many return the next, from one small stored summary per day."""
    path = scratch_path(spark, "daily-clients")
    clients.daily_client_sketches(table(spark, data_dir, "request_log")).write.parquet(path)
    return clients.returning_clients(spark.read.parquet(path))


def latency_percentile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency percentiles per hour, day and overall, merged from one stored summary per minute."""
    path = scratch_path(spark, "minute-latencies")
    clients.minute_latency_sketches(table(spark, data_dir, "request_log")).write.parquet(path)
    return clients.latency_history(spark.read.parquet(path))


def log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per hour that the raw and the structured access log share, or that one of them lacks."""
    return clients.reconcile(parse_access_log(table(spark, data_dir, "log_lines")), table(spark, data_dir, "request_log"))


LOG_RECONCILIATION_SQL = RAW_FIELDS_SQL + f"""
, r AS (SELECT time, ip, method, endpoint, status_code, count(*) AS n FROM parsed WHERE NOT malformed AND time IS NOT NULL GROUP BY ALL),
s AS (SELECT time, ip, method, endpoint, status_code, count(*) AS m FROM ({TIMED_SQL}) GROUP BY ALL),
b AS (
  SELECT coalesce(r.time, s.time) AS time, coalesce(n, 0) AS n, coalesce(m, 0) AS m FROM r FULL JOIN s
  ON r.time = s.time AND r.ip IS NOT DISTINCT FROM s.ip AND r.method IS NOT DISTINCT FROM s.method
     AND r.endpoint IS NOT DISTINCT FROM s.endpoint AND r.status_code IS NOT DISTINCT FROM s.status_code
)
SELECT date_trunc('hour', time) AS hour, CAST(sum(n) AS BIGINT) AS raw_requests, CAST(sum(m) AS BIGINT) AS structured_requests,
       CAST(sum(least(n, m)) AS BIGINT) AS matched, CAST(sum(n - least(n, m)) AS BIGINT) AS only_raw,
       CAST(sum(m - least(n, m)) AS BIGINT) AS only_structured
FROM b GROUP BY 1
"""
