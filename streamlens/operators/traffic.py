"""Domain-traffic records: JSON parsing and event-time window totals.

Records are JSON objects with ``id``, ``domain``, ``count`` and ``time``. A
record is valid for the window reports when ``count`` is a JSON integer and
``time`` is ``yyyy-MM-dd HH:mm:ss`` (space or ``T``) naming a real UTC time.
Windows are half-open ``[start, end)`` and aligned to the epoch. The window
functions take batch or streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions.parsing import integer_number, iso_utc_timestamp, utc_date


def parse_traffic(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed ``id, domain, count, time`` from JSON text; other columns are kept.

    A missing, NULL or wrongly typed field reads as NULL; text that is not a
    JSON object gives four NULLs.
    """
    others = [c for c in feed.columns if c != value_col]
    # Inside an array, text before or after the object makes the whole invalid.
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col(value_col), F.lit("]"))), "$",
                              "array<struct<id variant, domain variant, count variant, time variant>>")
    # Spark moves no filter below explode or inline, so each text is parsed once, and each time too.
    parsed = feed.select(F.explode(F.array(items)).alias("_items"), *others)

    def field(name: str, kind: str, sql_type: str):
        value = F.get("_items", F.lit(0))[name]
        return F.when((F.size("_items") == 1) & (F.schema_of_variant(value) == kind),
                      F.try_variant_get(value, "$", sql_type)).alias(name)

    fields = F.struct(field("id", "STRING", "string"), field("domain", "STRING", "string"),
                      field("count", "BIGINT", "int"), field("time", "STRING", "string"))
    typed = F.struct("id", "domain", "count", iso_utc_timestamp("time").alias("time"))
    return parsed.select(F.inline(F.array(fields)), *others).select(F.inline(F.array(typed)), *others)


def valid_records(parsed: DataFrame) -> DataFrame:
    """Records with an integer count and a valid time."""
    return parsed.where(F.col("count").isNotNull() & F.col("time").isNotNull())


def window_totals(records: DataFrame, duration: str, slide: str | None = None,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of ``count`` per event-time window (and optional keys).

    A sliding window (``slide`` shorter than ``duration``) places each record in
    ``duration / slide`` windows.
    """
    win = F.window("time", duration, slide) if slide else F.window("time", duration)
    return (records.groupBy(win.alias("window"), *keys)
            .agg(F.sum("count").cast("bigint").alias("total_count"))
            .select(F.col("window.start").alias("start"), F.col("window.end").alias("end"),
                    *keys, "total_count"))


def domain_hour_totals(records: DataFrame) -> DataFrame:
    """Total count per domain and clock hour; records without a domain are skipped."""
    return window_totals(records.where(F.col("domain").isNotNull()), "1 hour",
                         keys=("domain",))


def top_domain_per_window(totals: DataFrame) -> DataFrame:
    """Domains whose total equals the largest total of their window; ties kept.

    The maximum per window is a grouped aggregate joined back on
    ``(start, total)``, so no window's rows are ever sorted in one task.
    """
    best = totals.groupBy("start").agg(F.max("total_count").alias("total_count"))
    return (totals.join(best, ["start", "total_count"], "inner")
            .select("start", "end", "domain", "total_count"))


def duplicate_report(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Record ids seen in two or more rows, with copies, texts and file range.

    Rows are first reduced to distinct ``(id, text)`` pairs, then to ids, so
    distinct texts are counted without an expanded copy of every row.
    """
    texts = feed.select(F.col(value_col).alias("text"), F.col(value_col).alias("value"), "batch_no")
    ids = parse_traffic(texts, "text").select("id", "value", "batch_no")
    per_text = (ids.where(F.col("id").isNotNull())
                .groupBy("id", "value")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min("batch_no").alias("lo"), F.max("batch_no").alias("hi")))
    return (per_text.groupBy("id")
            .agg(F.sum("n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).alias("distinct_texts"),
                 F.min("lo").alias("first_batch"),
                 F.max("hi").alias("last_batch"))
            .where(F.col("copies") >= 2))


def earliest_by_id(parsed: DataFrame) -> DataFrame:
    """Each record id once: the copy from the earliest file (then smallest text).

    ``parsed`` carries ``id`` (never null), ``batch_no`` and the record text as ``raw``.
    Copies are reduced per id with ``min_by``, a grouped aggregate combined map-side.
    """
    payload = F.struct(*[c for c in parsed.columns if c != "id"])
    return (parsed.groupBy("id").agg(F.min_by(payload, F.struct("batch_no", "raw")).alias("r"))
            .select("id", "r.*"))


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """:func:`earliest_by_id`, and all records without an id, which cannot be matched."""
    return (earliest_by_id(parsed.where(F.col("id").isNotNull()))
            .unionByName(parsed.where(F.col("id").isNull())))


def daily_domain_growth(records: DataFrame) -> DataFrame:
    """Each domain's total per UTC date, its share of the date and its change from the day before.

    Domains differ neither by outer spaces nor by the case of A-Z; records without one are skipped.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    domain = F.translate(F.trim("domain"), upper, upper.lower())
    totals = (records.select(domain.alias("domain"), utc_date("time").alias("date"), "count").where("domain != ''")
              .groupBy("domain", "date").agg(F.sum("count").alias("total_count")))
    dates = totals.groupBy("date").agg(F.sum("total_count").alias("of_all"))
    day_before = Window.partitionBy("domain").orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    previous = F.coalesce(F.sum("total_count").over(day_before), F.lit(0))
    return (totals.withColumn("previous_count", previous).join(dates, "date")
            .select("domain", "date", "total_count", F.try_divide("total_count", "of_all").alias("day_share"),
                    "previous_count", (F.col("total_count") - F.col("previous_count")).alias("change")))


def parse_timed_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``time`` and ``count`` of two-field ``time,count`` lines; other columns are kept.

    Both are NULL on a line that has another number of fields.
    """
    parts = F.split(F.col(value_col), ",", -1)
    two = F.size(parts) == 2
    fields = F.struct(F.when(two, iso_utc_timestamp(F.get(parts, 0))).alias("time"),
                      F.when(two, integer_number(F.get(parts, 1))).alias("count"))
    return lines.select(F.inline(F.array(fields)), *[c for c in lines.columns if c != value_col])
