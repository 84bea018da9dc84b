"""Structured access-log reports.

Input rows carry ``ip, timestamp, method, endpoint, status_code, latency`` (the
first five as text, latency in milliseconds) and possibly ``batch_no``. Times
are text; a time is valid when it reads ``yyyy-MM-dd HH:mm:ss`` with a space or
``T`` and names a real UTC calendar time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.parsing import iso_utc_timestamp, truncate_to_minute


def cast_timestamp(log: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace the text time column by the parsed UTC timestamp (NULL if invalid)."""
    return log.withColumn(column, iso_utc_timestamp(column))


def with_latency_seconds(log: DataFrame) -> DataFrame:
    """Add ``latency_sec = latency / 1000`` as a double."""
    return log.withColumn("latency_sec", F.col("latency") / F.lit(1000))


def filter_status_endpoint(log: DataFrame, status: str = "400",
                           endpoint: str = "/users") -> DataFrame:
    """Rows with exactly this status text on exactly this endpoint."""
    return log.where((F.col("status_code") == F.lit(status))
                     & (F.col("endpoint") == F.lit(endpoint)))


def latency_stats(log: DataFrame, keys: tuple[str, ...] = ("method", "endpoint")) -> DataFrame:
    """Max, min and mean latency per group; NULL keys form groups of their own."""
    return log.groupBy(*keys).agg(
        F.max("latency").alias("max_latency"),
        F.min("latency").alias("min_latency"),
        F.avg("latency").cast("double").alias("mean_latency"),
    )


# The same report in SQL text over a named view; the view name is substituted as
# an identifier, the row filter values are bound parameters.
LATENCY_STATS_SQL = """
SELECT method, endpoint,
       max(latency) AS max_latency,
       min(latency) AS min_latency,
       CAST(avg(latency) AS DOUBLE) AS mean_latency
FROM IDENTIFIER(:view)
GROUP BY method, endpoint
"""


def latency_stats_sql(log: DataFrame, view_name: str = "access_log") -> DataFrame:
    """``latency_stats`` answered in SQL text over a session view."""
    log.createOrReplaceTempView(view_name)
    return log.sparkSession.sql(LATENCY_STATS_SQL, args={"view": view_name})


def timed_requests(log: DataFrame) -> DataFrame:
    """Rows with a valid time, as the column ``time``."""
    return _timed(log).withColumnRenamed("_ts", "time")


def _timed(log: DataFrame) -> DataFrame:
    # Spark moves no filter below explode, so each time is parsed once.
    return (log.select("*", F.explode(F.array(iso_utc_timestamp("timestamp"))).alias("_ts"))
            .where(F.col("_ts").isNotNull()))


def _valid_hour_minute(log: DataFrame) -> DataFrame:
    """Rows with a valid time, plus its UTC hour and minute.

    A valid time has the fixed layout ``yyyy-MM-dd HH:mm:ss`` (or ``T``), so
    after the one parse that validates it, hour and minute are read from the
    text instead of parsing the time a second time.
    """
    return (log.where(iso_utc_timestamp("timestamp").isNotNull())
            .withColumn("hour", F.substring("timestamp", 12, 2).cast("int"))
            .withColumn("minute", F.substring("timestamp", 15, 2).cast("int")))


def clients_by_minute(log: DataFrame) -> DataFrame:
    """Requests per client IP and minute of the day (dates merged), one row each."""
    return (_valid_hour_minute(log.where(F.col("ip").isNotNull())).groupBy("hour", "minute", "ip")
            .agg(F.count(F.lit(1)).alias("requests")))


BAD_REQUESTS_SQL = """
SELECT ip,
       CASE WHEN timestamp RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$'
            THEN try_to_timestamp(concat(replace(timestamp, 'T', ' '), '+00:00'), 'yyyy-MM-dd HH:mm:ssXXX')
       END AS timestamp,
       method, endpoint, status_code, latency, latency / 1000 AS latency_sec
FROM IDENTIFIER(:view) WHERE status_code = '400' AND endpoint = '/users'
"""


def bad_requests_sql(log: DataFrame, view_name: str = "access_log") -> DataFrame:
    """The /users requests answered with 400, typed in SQL text over a session view."""
    log.createOrReplaceTempView(view_name)
    return log.sparkSession.sql(BAD_REQUESTS_SQL, args={"view": view_name})


def ips_by_minute(log: DataFrame) -> DataFrame:
    """Per minute of the day (dates merged): sorted distinct IPs and request counts.

    ``ip_count`` counts rows with a non-NULL ip, repeats included;
    ``distinct_ip_count`` is the size of ``ip_list``. The first aggregate
    reduces rows to distinct ``(hour, minute, ip)`` with counts (combined
    map-side), so the hot client costs one row per minute in the shuffle; the
    second builds one list per minute.
    """
    per_ip = (_valid_hour_minute(log).select("hour", "minute", "ip")
              .groupBy("hour", "minute", "ip").agg(F.count(F.lit(1)).alias("n")))
    return (per_ip.groupBy("hour", "minute")
            .agg(F.array_sort(F.collect_list("ip")).alias("ip_list"),
                 F.sum(F.when(F.col("ip").isNotNull(), F.col("n")).otherwise(F.lit(0)))
                 .cast("bigint").alias("ip_count"))
            .select("hour", "minute", "ip_list", "ip_count",
                    F.size("ip_list").cast("bigint").alias("distinct_ip_count"))
            .orderBy("hour", "minute"))


# The per-minute client report in Spark SQL text. The view is an identifier
# parameter; the time layout and its pattern are bound values.
IPS_BY_MINUTE_SQL = """
WITH timed AS (
  SELECT ip,
         CASE WHEN timestamp RLIKE :layout
              THEN try_to_timestamp(concat(replace(timestamp, 'T', ' '), 'Z'), :pattern)
         END AS ts
  FROM IDENTIFIER(:view)
),
per_ip AS (
  SELECT CAST(floor(pmod(unix_seconds(ts), 86400) / 3600) AS INT) AS hour,
         CAST(floor(pmod(unix_seconds(ts), 3600) / 60) AS INT) AS minute,
         ip,
         count(*) AS n
  FROM timed
  WHERE ts IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT hour, minute,
       array_sort(collect_list(ip)) AS ip_list,
       CAST(sum(CASE WHEN ip IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS ip_count,
       CAST(size(array_sort(collect_list(ip))) AS BIGINT) AS distinct_ip_count
FROM per_ip
GROUP BY hour, minute
ORDER BY hour, minute
"""


def ips_by_minute_sql(log: DataFrame, view_name: str = "access_log") -> DataFrame:
    """``ips_by_minute`` answered in SQL text over a named session view."""
    from streamlens.functions.parsing import ISO_TIME_REGEX

    log.createOrReplaceTempView(view_name)
    return log.sparkSession.sql(
        IPS_BY_MINUTE_SQL,
        args={"view": view_name, "layout": ISO_TIME_REGEX, "pattern": "yyyy-MM-dd HH:mm:ssX"},
    )


def requests_per_minute(log: DataFrame) -> DataFrame:
    """Requests and distinct clients per calendar minute, in time order.

    Counted in two grouped steps, ``(minute, ip)`` then minute, so distinct IPs
    come from one shuffle of pre-combined pairs instead of an expanded copy of
    every row.
    """
    per_ip = (_timed(log)
              .select(truncate_to_minute("_ts").alias("minute_start"), "ip")
              .groupBy("minute_start", "ip").agg(F.count(F.lit(1)).alias("n")))
    return (per_ip.groupBy("minute_start")
            .agg(F.sum("n").cast("bigint").alias("requests"),
                 F.count("ip").alias("distinct_ips"))
            .orderBy("minute_start"))


def endpoint_status_classes(log: DataFrame) -> DataFrame:
    """Requests per endpoint and status class, with the 4xx+5xx share."""
    cls = F.substring("status_code", 1, 1)

    def n(c: str):
        return F.count(F.when(cls == F.lit(c), F.lit(1))).alias(f"s{c}xx")

    return (log.groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("total"), n("2"), n("3"), n("4"), n("5"))
            .withColumn("error_share",
                        ((F.col("s4xx") + F.col("s5xx")) / F.col("total")).cast("double")))


def approx_distinct_ips_by_minute(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct IPs per minute of the day, from mergeable HLL sketches.

    ``lg_config_k=14`` gives a relative standard error near 0.8 %; small sets are
    held as exact coupon lists inside the sketch. ``requests`` is exact.
    """
    timed = _valid_hour_minute(log).select("hour", "minute", "ip")
    return (timed.groupBy("hour", "minute")
            .agg(F.hll_sketch_agg("ip", lg_config_k).alias("sketch"),
                 F.count(F.lit(1)).alias("requests"))
            .select("hour", "minute",
                    F.round(F.hll_sketch_estimate("sketch")).cast("bigint")
                    .alias("approx_distinct_ips"),
                    "requests"))


def approx_latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per endpoint (values that occur)."""
    return (log.where(F.col("latency").isNotNull())
            .groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("p"))
            .select("endpoint", "n",
                    F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"),
                    F.col("p")[2].alias("p99")))


def sort_multi_column(log: DataFrame) -> DataFrame:
    """Rows sorted by endpoint, method, latency, NULLs first in each.

    Rows equal on all three keys may come in any order, so a hash of the whole
    row breaks ties: the range partitioner can then split a very common key
    combination over several tasks instead of sorting it in one.
    """
    return log.orderBy(F.col("endpoint").asc_nulls_first(),
                       F.col("method").asc_nulls_first(),
                       F.col("latency").asc_nulls_first(),
                       F.xxhash64(*log.columns))


def parse_csv_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Comma-separated log text lines to the six typed log columns.

    Fields 1-5 are text (empty becomes NULL) and field 6 an integer latency.
    ``malformed`` is true, and all six columns NULL, when a line does not have
    exactly six fields or field 6 is non-empty and not an integer.
    """
    from streamlens.functions.parsing import INTEGER_REGEX
    from streamlens.schemas import ACCESS_LOG_FIELDS

    parts = F.split(F.col(value_col), ",", -1)
    latency_text = F.get(parts, 5)
    latency = F.when(latency_text.rlike(INTEGER_REGEX), latency_text.try_cast("int"))
    bad = (F.size(parts) != 6) | ((latency_text != F.lit("")) & latency.isNull())
    bad = F.coalesce(bad, F.lit(True))
    text = [F.when(~bad, F.nullif(F.get(parts, i), F.lit(""))).alias(name)
            for i, name in enumerate(ACCESS_LOG_FIELDS[:5])]
    return lines.select(*text, F.when(~bad, latency).alias("latency"), bad.alias("malformed"))


def client_sessions(log: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Sessions per client IP: requests separated by less than ``gap_s`` seconds.

    Rows are first reduced to ``(ip, minute)`` buckets with their first and last
    request second (combined map-side), so a hot client costs one row per active
    minute. Requests inside a minute are less than a gap apart, so sessions can
    only break between buckets: a bucket opens a session when its first request
    comes ``gap_s`` or more after the previous bucket's last one. The per-client
    ordering then runs over buckets, whose number is bounded by the time span,
    not by the request volume. ``session_end`` is the last request plus the gap.
    """
    secs = F.unix_seconds("_ts")
    buckets = (_timed(log).where(F.col("ip").isNotNull())
               .groupBy("ip", F.floor(secs / 60).alias("minute"))
               .agg(F.min(secs).alias("first_s"), F.max(secs).alias("last_s"),
                    F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("ip").orderBy("minute")
    opened = buckets.withColumn(
        "opens", F.when(F.lag("last_s").over(w).isNull()
                        | (F.col("first_s") - F.lag("last_s").over(w) >= gap_s), 1).otherwise(0))
    numbered = opened.withColumn(
        "session", F.sum("opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("ip", "session")
            .agg(F.min("first_s").alias("start_s"), F.max("last_s").alias("last_s"),
                 F.sum("n").alias("requests"))
            .select("ip",
                    F.timestamp_seconds("start_s").alias("session_start"),
                    F.timestamp_seconds(F.col("last_s") + gap_s).alias("session_end"),
                    F.col("requests").cast("bigint").alias("requests"),
                    (F.col("last_s") - F.col("start_s")).cast("bigint").alias("active_seconds")))


def auth_failure_bursts(log: DataFrame, span_s: int = 300) -> DataFrame:
    """Per client IP, the most unauthorized (401) requests within any ``span_s`` seconds.

    Failures are first counted per second (combined map-side), so the sliding sum of
    a busy client runs over its distinct seconds and not over its requests.
    """
    per_second = (_timed(log.where(F.col("ip").isNotNull() & (F.col("status_code") == "401")))
                  .groupBy("ip", F.unix_seconds("_ts").alias("s")).agg(F.count(F.lit(1)).alias("n")))
    ahead = Window.partitionBy("ip").orderBy("s").rangeBetween(0, span_s - 1)
    best = F.max(F.struct("burst", (-F.col("s")).alias("before")))
    return (per_second.withColumn("burst", F.sum("n").over(ahead))
            .groupBy("ip").agg(F.sum("n").alias("failures"), best.alias("best"))
            .select("ip", "failures", F.col("best.burst").alias("peak_failures"),
                    F.timestamp_seconds(-F.col("best.before")).alias("peak_start")))


def checkout_funnel(log: DataFrame) -> DataFrame:
    """Clients per UTC date that searched, then used the cart, then checked out.

    A page is the endpoint without its query and one final slash. A client's day is
    one row: its first search, the seconds (at most 86,400) at which it used the
    cart, and its last checkout.
    """
    page = F.regexp_replace(F.substring_index("endpoint", "?", 1), r"/\z", "")
    at = F.unix_seconds("_ts")
    days = (_timed(log.where(F.col("ip").isNotNull()))
            .groupBy(F.to_date(F.substring("timestamp", 1, 10)).alias("date"), "ip")
            .agg(F.min(F.when(page == "/search", at)).alias("search"),
                 F.collect_set(F.when(page == "/cart", at)).alias("carts"),
                 F.max(F.when(page == "/checkout", at)).alias("checkout"))
            .where(F.col("search").isNotNull())
            .withColumn("cart", F.array_min(F.filter("carts", lambda t: t > F.col("search")))))
    return (days.groupBy("date")
            .agg(F.count(F.lit(1)).alias("searched"), F.count("cart").alias("carted"),
                 F.count(F.when(F.col("checkout") > F.col("cart"), 1)).alias("checked_out"))
            .withColumn("conversion", F.col("checked_out") / F.col("searched")))
