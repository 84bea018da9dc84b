"""Reports on what clients did over time, from the structured access log.

A request counts when its time is valid (see ``request_log``) and, where clients
are told apart, its ip isn't null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.parsing import truncate_to_minute, utc_date
from streamlens.operators import timelines
from streamlens.operators.request_log import timed_requests


def last_success_before_errors(log: DataFrame) -> DataFrame:
    """Each server error with the same client's latest successful request strictly before it.

    Of several successes in one second, the smallest endpoint is named.
    """
    known = timed_requests(log).where(F.col("ip").isNotNull())
    errors = known.where(F.col("status_code").startswith("5")).select("ip", "endpoint", "status_code", "time")
    successes = (known.where(F.col("status_code").startswith("2"))
                 .groupBy("ip", "time").agg(F.min("endpoint").alias("endpoint")))
    found = timelines.latest_before(errors, successes, ["ip"])
    return found.select("ip", "endpoint", "status_code", F.col("time").alias("failed_at"),
                        F.col("latest.time").alias("last_success_at"),
                        F.col("latest.endpoint").alias("last_success_endpoint"),
                        (F.unix_seconds("time") - F.unix_seconds("latest.time")).alias("seconds_since"))


def service_slow_spells(log: DataFrame, catalog: DataFrame, slow_ms: int = 1000) -> DataFrame:
    """Stretches of time in which a service always had a slow request running, and who arrived in them.

    A request runs for its latency from its time on. Slow requests are first reduced to one
    per service and second, and clients to one row per spell.
    """
    known = (timed_requests(log).join(catalog.select("endpoint", "service"), "endpoint")
             .select("service", "ip", "latency", F.unix_millis("time").alias("at")))
    slow = (known.where(F.col("latency") >= slow_ms).groupBy("service", F.col("at").alias("start"))
            .agg(F.max(F.col("at") + F.col("latency")).alias("end"), F.count(F.lit(1)).alias("n")))
    spells = timelines.merge_spans(slow, ["service"], 3_600_000)
    spell = ["service", "start", "end", "n"]
    arrived = (timelines.join_spans(known, spells, ["service"], "at", 60_000)
               .groupBy(*spell, "ip").agg(F.count(F.lit(1)).alias("requests"))
               .groupBy(*spell).agg(F.sum("requests").alias("requests"), F.count("ip").alias("clients")))
    return arrived.select("service", F.timestamp_millis("start").alias("start"), F.timestamp_millis("end").alias("end"),
                          F.col("n").alias("slow_requests"), "requests", "clients")


def page_paths(log: DataFrame, gap_s: int = 1800, block_s: int = 86_400) -> DataFrame:
    """How often clients viewed three pages in a row within a session, ranked by frequency.

    A page is the endpoint without its query and one final slash. Requests in a row for
    the same page are one view; a pause of ``gap_s`` seconds ends a session.

    Each client's requests are ordered in blocks of ``block_s`` seconds, so a busy client
    is spread over tasks and requests are shuffled once. A path that ends at a block's
    third view or later lies inside the block. For the others, only the first two and the
    last two views of each block are put in order per client.
    """
    page = F.regexp_replace(F.substring_index("endpoint", "?", 1), r"/\z", "")
    seen = (timed_requests(log).where(F.col("ip").isNotNull() & F.col("endpoint").isNotNull())
            .select("ip", F.unix_seconds("time").alias("at"), page.alias("page"))
            .withColumn("block", F.floor(F.col("at") / block_s)))
    path = ["page_1", "page_2", "page_3"]

    def paths(views: DataFrame, order: Window) -> DataFrame:
        """The path that ends at each view, if its session has two views before it."""
        before = views.select("ip", "place", F.lag("page", 2).over(order).alias("page_1"), F.lag("page").over(order).alias("page_2"),
                              F.col("page").alias("page_3"), (~F.col("opens") & ~F.lag("opens").over(order)).alias("goes_on"))
        return before.where(F.col("goes_on") & F.col("page_1").isNotNull())

    block = Window.partitionBy("ip", "block")
    inside = block.orderBy("at", "page")
    # A block's first request has no known predecessor yet: its "opens" stays null.
    views = (seen.withColumns({"opens": F.col("at") - F.lag("at").over(inside) >= gap_s, "previous": F.lag("page").over(inside),
                               "until": F.max("at").over(block)})
             .where("opens IS NULL OR opens OR page != previous")
             .withColumns({"place": F.row_number().over(inside), "second_next": F.lead("at", 2).over(inside)}))

    client = Window.partitionBy("ip").orderBy("at", "page", "place")
    edges = (views.where("place <= 2 OR second_next IS NULL").select("ip", "at", "page", "opens", "until", "place")
             .withColumns({"opens": F.coalesce("opens", F.col("at") - F.lag("until").over(client) >= gap_s, F.lit(True)),
                           "previous": F.lag("page").over(client)})
             .where("place > 1 OR opens OR page != previous"))
    found = paths(views, inside).where("place > 2").unionByName(paths(edges, client).where("place <= 2"))
    counted = (found.groupBy(*path, "ip").agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*path).agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("clients")))
    # Ranks are found among the distinct frequencies, of which there are few.
    more = Window.orderBy(F.desc("occurrences")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (counted.groupBy("occurrences").agg(F.count(F.lit(1)).alias("paths"))
             .select("occurrences", (F.coalesce(F.sum("paths").over(more), F.lit(0)) + 1).alias("rank")))
    return counted.join(ranks, "occurrences").select(*path, "occurrences", "clients", "rank")


def service_usage(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests and distinct clients per endpoint, service and tier, and of all, in one report.

    Requests are reduced to one row per endpoint and client before they are grouped in the
    four ways, so a client is told apart without a second copy of the log.
    """
    levels = ["endpoint", "service", "tier"]
    per_client = (log.join(catalog.select(*levels), "endpoint")
                  .groupBy(*levels, "ip").agg(F.count(F.lit(1)).alias("n")))
    grouped = (per_client.groupingSets([[F.col(c), F.col("ip")] for c in levels] + [[F.col("ip")]], *levels, "ip")
               .agg(F.sum("n").alias("n"), *[F.grouping(c).alias(f"_{c}") for c in levels]))
    own = lambda value, rest: F.coalesce(*[F.when(F.col(f"_{c}") == 0, value(c)) for c in levels], F.lit(rest))
    named = grouped.select(own(F.lit, "total").alias("level"), own(lambda c: F.col(c).cast("string"), "all").alias("name"), "ip", "n")
    return named.groupBy("level", "name").agg(F.sum("n").alias("requests"), F.count("ip").alias("clients"))


# ---------------------------------------------------------------- stored summaries


def daily_client_sketches(log: DataFrame, lg_entries: int = 15) -> DataFrame:
    """One theta sketch of the clients per UTC date.

    Up to ``2 ** lg_entries`` clients, a sketch is exact; beyond that its error is near 0.6 %.
    """
    known = timed_requests(log).where(F.col("ip").isNotNull())
    return known.groupBy(utc_date("time").alias("date")).agg(F.theta_sketch_agg("ip", lg_entries).alias("clients"))


def returning_clients(sketches: DataFrame) -> DataFrame:
    """Clients per date, and how many of them came back the next day, from daily sketches alone."""
    next_day = sketches.select(F.date_sub("date", 1).alias("date"), F.col("clients").alias("next"))
    both = F.theta_sketch_estimate(F.theta_intersection("clients", "next"))
    return (sketches.join(next_day, "date", "left")
            .select("date", F.theta_sketch_estimate("clients").alias("clients"), F.coalesce(both, F.lit(0)).cast("long").alias("returned")))


def minute_latency_sketches(log: DataFrame, k: int = 2048) -> DataFrame:
    """One quantile sketch of the latencies per minute; ``k`` of 2048 keeps ranks within 0.2 %."""
    known = timed_requests(log).where(F.col("latency").isNotNull())
    return (known.groupBy(truncate_to_minute("time").alias("minute"))
            .agg(F.kll_sketch_agg_bigint(F.col("latency").cast("long"), k).alias("latencies")))


def latency_history(sketches: DataFrame) -> DataFrame:
    """Latency percentiles per hour, per day and of all time, merged from minute sketches."""
    def down_to(seconds: int) -> Column:
        at = F.unix_seconds("minute")
        return F.timestamp_seconds(at - F.pmod(at, F.lit(seconds)))

    # A day is merged from its hours, and all time from the days.
    hours = sketches.groupBy(down_to(3600).alias("minute")).agg(F.kll_merge_agg_bigint("latencies").alias("latencies"))
    days = hours.groupBy(down_to(86400).alias("minute")).agg(F.kll_merge_agg_bigint("latencies").alias("latencies"))
    total = days.agg(F.min("minute").alias("minute"), F.kll_merge_agg_bigint("latencies").alias("latencies")).where("minute is not null")
    spans = [df.withColumn("span", F.lit(name)) for name, df in (("hour", hours), ("day", days), ("all", total))]
    at = lambda q: F.kll_sketch_get_quantile_bigint("latencies", F.lit(q)).cast("int")
    return (spans[0].unionByName(spans[1]).unionByName(spans[2])
            .select("span", F.col("minute").alias("start"), F.kll_sketch_get_n_bigint("latencies").alias("n"),
                    at(0.5).alias("p50"), at(0.95).alias("p95"), at(0.99).alias("p99")))


# ---------------------------------------------------------------- two logs of the same requests


def reconcile(raw: DataFrame, log: DataFrame) -> DataFrame:
    """Per UTC hour, the requests that the parsed raw lines and the structured log share or have alone.

    Requests agree in time, ip, method, endpoint and status. Copies are matched one to one:
    both logs are counted per distinct request in a single shuffle.
    """
    same = ["time", "ip", "method", "endpoint", "status_code"]
    lines = raw.where(~F.col("malformed") & F.col("time").isNotNull()).select(*same, F.lit(1).alias("raw"), F.lit(0).alias("own"))
    rows = timed_requests(log).select(*same, F.lit(0).alias("raw"), F.lit(1).alias("own"))
    counts = lines.unionByName(rows).groupBy(*same).agg(F.sum("raw").alias("raw"), F.sum("own").alias("own"))
    at = F.unix_seconds("time")
    total = lambda c, name: F.sum(c).alias(name)
    both = F.least("raw", "own")
    return (counts.groupBy(F.timestamp_seconds(at - F.pmod(at, F.lit(3600))).alias("hour"))
            .agg(total("raw", "raw_requests"), total("own", "structured_requests"), total(both, "matched"),
                 total(F.col("raw") - both, "only_raw"), total(F.col("own") - both, "only_structured")))
