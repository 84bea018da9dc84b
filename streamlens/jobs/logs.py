"""Access-log jobs over the structured ``request_log`` and raw ``log_lines`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.jobs import table
from streamlens.operators import access_log as raw
from streamlens.operators import request_log as rl
from streamlens.schemas import ACCESS_LOG_FIELDS
from streamlens.session import checkpoint_root
from streamlens.sources import files

# DuckDB: a text time that reads yyyy-MM-dd HH:mm:ss (space or T) as a UTC timestamp.
_ISO_TS = ("CASE WHEN regexp_full_match(timestamp, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}') "
           "THEN try_strptime(replace(timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")

# DuckDB: the structured log with its valid times, other rows left out.
TIMED_SQL = f"SELECT * FROM (SELECT * EXCLUDE (timestamp), {_ISO_TS} AS time FROM request_log) WHERE time IS NOT NULL"

# DuckDB: raw access-log lines split into their fields, malformed ones flagged.
RAW_FIELDS_SQL = r"""
WITH split AS (
  SELECT value, batch_no,
         string_split(trim(value, ' ' || chr(9) || chr(13) || chr(10)), ' | ') AS f
  FROM log_lines
), fields AS (
  SELECT value AS raw, batch_no, len(f) < 4 AS malformed,
         CASE WHEN len(f) >= 4 THEN f[1] END AS ip,
         CASE WHEN len(f) >= 4 THEN regexp_replace(f[2], '^\[|\]$', '', 'g') END AS time_text,
         CASE WHEN len(f) >= 4 THEN regexp_replace(f[3], '^"|"$', '', 'g') END AS request,
         CASE WHEN len(f) >= 4 THEN f[4] END AS status_code
  FROM split
), parsed AS (
  SELECT ip, time_text,
         CASE WHEN regexp_full_match(time_text,
                '\d{1,2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(time_text, '%d/%b/%Y:%H:%M:%S') END AS time,
         request,
         string_split(request, ' ')[1] AS method,
         CASE WHEN len(string_split(request, ' ')) >= 2 THEN string_split(request, ' ')[2] END
           AS endpoint,
         status_code, malformed, raw, batch_no
  FROM fields
)
"""


# ---------------------------------------------------------------- structured log


def log_ips_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute of the day: sorted distinct client IPs, requests with an IP,
    distinct IPs; read from the ``request_log`` table."""
    return rl.ips_by_minute(table(spark, data_dir, "request_log"))


LOG_IPS_BY_MINUTE_SQL = f"""
WITH t AS (SELECT ip, {_ISO_TS} AS ts FROM request_log)
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
       coalesce(list_sort(list_distinct(list(ip) FILTER (WHERE ip IS NOT NULL))), [])
         AS ip_list,
       CAST(count(ip) AS BIGINT) AS ip_count,
       CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ip_count
FROM t WHERE ts IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-minute client report answered in SQL text over a named view."""
    return rl.ips_by_minute_sql(table(spark, data_dir, "request_log"), "request_log_view")


SQL_VIEW_SQL = LOG_IPS_BY_MINUTE_SQL


def log_clients_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client IP and minute of the day, as rows instead of lists."""
    return rl.clients_by_minute(table(spark, data_dir, "request_log"))


LOG_CLIENTS_BY_MINUTE_SQL = f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute, ip, count(*) AS requests
FROM (SELECT ip, {_ISO_TS} AS ts FROM request_log) WHERE ip IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def log_sql_bad_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The /users requests answered with 400, asked in SQL text over a named view."""
    return rl.bad_requests_sql(table(spark, data_dir, "request_log"), "request_log_bad")


LOG_SQL_BAD_REQUESTS_SQL = f"""
SELECT ip, {_ISO_TS} AS timestamp, method, endpoint, status_code, latency, latency / 1000 AS latency_sec
FROM request_log WHERE status_code = '400' AND endpoint = '/users'
"""


def log_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Max, min and mean latency per (method, endpoint)."""
    return rl.latency_stats(table(spark, data_dir, "request_log"))


LOG_LATENCY_STATS_SQL = """
SELECT method, endpoint, max(latency) AS max_latency, min(latency) AS min_latency,
       CAST(avg(latency) AS DOUBLE) AS mean_latency
FROM request_log GROUP BY method, endpoint
"""


def log_latency_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with ``latency_sec`` added."""
    return rl.with_latency_seconds(table(spark, data_dir, "request_log"))


LOG_LATENCY_SECONDS_SQL = """
SELECT *, CAST(latency AS DOUBLE) / 1000 AS latency_sec FROM request_log
"""


def log_cast_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its text time replaced by a UTC timestamp (NULL if invalid)."""
    return rl.cast_timestamp(table(spark, data_dir, "request_log"))


LOG_CAST_TIMESTAMP_SQL = f"""
SELECT ip, {_ISO_TS} AS timestamp, method, endpoint, status_code, latency, batch_no
FROM request_log
"""


def log_filter_status_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with status ``400`` on ``/users``."""
    return rl.filter_status_endpoint(table(spark, data_dir, "request_log"), "400", "/users")


LOG_FILTER_STATUS_ENDPOINT_SQL = """
SELECT * FROM request_log WHERE status_code = '400' AND endpoint = '/users'
"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the structured log."""
    return table(spark, data_dir, "request_log").agg(F.count(F.lit(1)).alias("rows"))


ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM request_log"


def sort_multi_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows sorted by endpoint, method and latency, NULLs first."""
    return rl.sort_multi_column(table(spark, data_dir, "request_log"))


SORT_MULTI_COLUMN_SQL = """
SELECT * FROM request_log
ORDER BY endpoint ASC NULLS FIRST, method ASC NULLS FIRST, latency ASC NULLS FIRST
"""


def log_requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per calendar minute."""
    return rl.requests_per_minute(table(spark, data_dir, "request_log"))


LOG_REQUESTS_PER_MINUTE_SQL = f"""
WITH t AS (SELECT ip, {_ISO_TS} AS ts FROM request_log)
SELECT date_trunc('minute', ts) AS minute_start, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT ip) AS BIGINT) AS distinct_ips
FROM t WHERE ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def endpoint_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per endpoint and status class with the error share."""
    return rl.endpoint_status_classes(table(spark, data_dir, "request_log"))


ENDPOINT_STATUS_CLASSES_SQL = """
SELECT endpoint, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE left(status_code, 1) = '2') AS BIGINT) AS s2xx,
       CAST(count(*) FILTER (WHERE left(status_code, 1) = '3') AS BIGINT) AS s3xx,
       CAST(count(*) FILTER (WHERE left(status_code, 1) = '4') AS BIGINT) AS s4xx,
       CAST(count(*) FILTER (WHERE left(status_code, 1) = '5') AS BIGINT) AS s5xx,
       CAST(count(*) FILTER (WHERE left(status_code, 1) IN ('4', '5')) AS DOUBLE) / count(*)
         AS error_share
FROM request_log GROUP BY endpoint
"""


def approx_distinct_ips_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct client IPs per minute of the day (HLL sketches)."""
    return rl.approx_distinct_ips_by_minute(table(spark, data_dir, "request_log"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 latency per endpoint."""
    return rl.approx_latency_percentiles(table(spark, data_dir, "request_log"))


# ---------------------------------------------------------------- raw log lines


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.parse_access_log(table(spark, data_dir, "log_lines"))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split into ip, time, request, method, endpoint and status."""
    return _parsed_lines(spark, data_dir).drop("batch_no")


PARSE_ACCESS_LOG_SQL = RAW_FIELDS_SQL + """
SELECT ip, time_text, time, request, method, endpoint, status_code, malformed, raw FROM parsed
"""


def log_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines as (status_code, method, ip)."""
    return raw.request_fields(_parsed_lines(spark, data_dir))


LOG_REQUEST_FIELDS_SQL = RAW_FIELDS_SQL + """
SELECT status_code, method, ip FROM parsed WHERE NOT malformed
"""


def log_filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines with status 404."""
    return raw.filter_status(_parsed_lines(spark, data_dir), "404")


LOG_FILTER_STATUS_SQL = RAW_FIELDS_SQL + """
SELECT ip, time, method, endpoint, status_code FROM parsed
WHERE NOT malformed AND status_code = '404'
"""


def log_filter_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines with a 2xx status."""
    return raw.filter_status_class(_parsed_lines(spark, data_dir), "2")


LOG_FILTER_STATUS_CLASS_SQL = RAW_FIELDS_SQL + """
SELECT ip, time, method, endpoint, status_code FROM parsed
WHERE NOT malformed AND starts_with(status_code, '2')
"""


def log_filter_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed POST lines whose request mentions /playbooks."""
    return raw.filter_request(_parsed_lines(spark, data_dir), "POST", "/playbooks")


LOG_FILTER_REQUEST_SQL = RAW_FIELDS_SQL + """
SELECT ip, time, method, endpoint, status_code FROM parsed
WHERE NOT malformed AND starts_with(request, 'POST') AND contains(request, '/playbooks')
"""


def log_count_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed lines per method."""
    return raw.count_by_method(_parsed_lines(spark, data_dir))


LOG_COUNT_BY_METHOD_SQL = RAW_FIELDS_SQL + """
SELECT method, CAST(count(*) AS BIGINT) AS count FROM parsed WHERE NOT malformed GROUP BY method
"""


def log_count_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed lines per minute of the day with an unpadded label."""
    return raw.count_by_minute(_parsed_lines(spark, data_dir))


LOG_COUNT_BY_MINUTE_SQL = RAW_FIELDS_SQL + """
SELECT CAST(hour(time) AS INTEGER) AS hour, CAST(minute(time) AS INTEGER) AS minute,
       hour(time) || ':' || minute(time) AS label, CAST(count(*) AS BIGINT) AS count
FROM parsed WHERE NOT malformed AND time IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def log_ips_by_status_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client IP per (status, method), duplicates kept, sorted."""
    return raw.ips_by_status_method(_parsed_lines(spark, data_dir))


LOG_IPS_BY_STATUS_METHOD_SQL = RAW_FIELDS_SQL + """
SELECT status_code, method, list_sort(list(ip)) AS ips, CAST(count(*) AS BIGINT) AS ip_count
FROM parsed WHERE NOT malformed GROUP BY status_code, method
"""


def raw_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed or untimed lines with their reason."""
    return raw.quarantine(_parsed_lines(spark, data_dir))


RAW_LOG_QUARANTINE_SQL = RAW_FIELDS_SQL + """
SELECT raw, batch_no, CASE WHEN malformed THEN 'fields' ELSE 'time' END AS reason
FROM parsed WHERE malformed OR time IS NULL
"""


def access_log_files(spark: SparkSession, csv_path: str, report_path: str) -> DataFrame:
    """Headerless CSV access logs, typed.

    How many rows lack each required field is written to ``report_path`` as JSON.
    """
    log = files.read_access_log_csv(spark, csv_path)
    files.count_missing(log, ACCESS_LOG_FIELDS[:-1]).write.mode("overwrite").json(report_path)
    return log


def raw_log_ip_report_files(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """End-to-end raw log job over text files: lines per ``(status, method, ip)``.

    Under ``out_path`` it writes ``quarantine`` (each malformed line's raw text,
    its ``batch_no`` if the files sit in ``batch_no=k`` folders, and how often it
    occurs there) and ``totals`` (all lines, and the malformed ones). The files
    are parsed once: everything comes from one grouped count.
    """
    parsed = raw.parse_access_log(files.read_text_lines(spark, text_path))
    aside = [c for c in ("raw", "batch_no") if c in parsed.columns]
    bad = F.col("malformed")
    checkpoint_root(spark)
    counted = (parsed.groupBy("malformed", "status_code", "method", "ip",
                              *[F.when(bad, F.col(c)).alias(c) for c in aside])
               .agg(F.count(F.lit(1)).alias("count")).checkpoint())
    (counted.where(bad).select(*aside, F.col("count").alias("lines"))
     .write.mode("overwrite").parquet(f"{out_path}/quarantine"))
    zero = F.lit(0)
    (counted.agg(F.coalesce(F.sum("count"), zero).alias("lines"),
                 F.coalesce(F.sum(F.when(bad, F.col("count"))), zero).alias("malformed_lines"))
     .write.mode("overwrite").parquet(f"{out_path}/totals"))
    return counted.where(~bad).select("status_code", "method", "ip", "count")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions with a 30-minute inactivity gap over the structured log."""
    return rl.client_sessions(table(spark, data_dir, "request_log"), 1800)


CLIENT_SESSIONS_SQL = f"""
WITH t AS (SELECT ip, epoch({_ISO_TS})::BIGINT AS s FROM request_log),
v AS (SELECT ip, s FROM t WHERE s IS NOT NULL AND ip IS NOT NULL),
f AS (
  SELECT ip, s, CASE WHEN lag(s) OVER w IS NULL OR s - lag(s) OVER w >= 1800 THEN 1 ELSE 0 END AS opens
  FROM v WINDOW w AS (PARTITION BY ip ORDER BY s)
),
g AS (SELECT ip, s, sum(opens) OVER (PARTITION BY ip ORDER BY s ROWS UNBOUNDED PRECEDING) AS session FROM f)
SELECT ip, make_timestamp(min(s) * 1000000) AS session_start,
       make_timestamp((max(s) + 1800) * 1000000) AS session_end,
       CAST(count(*) AS BIGINT) AS requests, CAST(max(s) - min(s) AS BIGINT) AS active_seconds
FROM g GROUP BY ip, session
"""


def auth_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signs of password guessing: each client's most 401 answers within five minutes."""
    return rl.auth_failure_bursts(table(spark, data_dir, "request_log"))


AUTH_FAILURE_BURSTS_SQL = f"""
WITH f AS (
  SELECT ip, {_ISO_TS} AS t FROM request_log WHERE ip IS NOT NULL AND status_code = '401'
), spans AS (
  SELECT ip, t, count(*) OVER (PARTITION BY ip ORDER BY t
    RANGE BETWEEN CURRENT ROW AND INTERVAL 299 SECOND FOLLOWING) AS n
  FROM f WHERE t IS NOT NULL
), peaks AS (SELECT ip, count(*) AS failures, max(n) AS peak_failures FROM spans GROUP BY ip)
SELECT ip, failures, peak_failures,
       (SELECT min(t) FROM spans s WHERE s.ip = p.ip AND s.n = p.peak_failures) AS peak_start
FROM peaks p
"""


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per day that searched, then used the cart, then checked out."""
    return rl.checkout_funnel(table(spark, data_dir, "request_log"))


CHECKOUT_FUNNEL_SQL = f"""
WITH v AS (
  SELECT ip, regexp_replace(string_split(endpoint, '?')[1], '/$', '') AS page, {_ISO_TS} AS t
  FROM request_log WHERE ip IS NOT NULL
), r AS (SELECT DISTINCT CAST(t AS DATE) AS date, ip, page, t FROM v WHERE t IS NOT NULL),
s AS (SELECT date, ip, min(t) AS t FROM r WHERE page = '/search' GROUP BY ALL),
c AS (SELECT date, ip, min(r.t) AS t FROM r JOIN s USING (date, ip) WHERE page = '/cart' AND r.t > s.t GROUP BY ALL),
o AS (SELECT DISTINCT date, ip FROM r JOIN c USING (date, ip) WHERE page = '/checkout' AND r.t > c.t)
SELECT s.date, count(*) AS searched, count(c.ip) AS carted, count(o.ip) AS checked_out,
       count(o.ip) / count(*) AS conversion
FROM s LEFT JOIN c USING (date, ip) LEFT JOIN o USING (date, ip) GROUP BY s.date
"""
