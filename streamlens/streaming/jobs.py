"""Streaming jobs: arriving files in, sinks out.

Each job reads a folder of arriving files (``batch_no=k`` sub-folders add the
file's ``batch_no``), applies the same operators as the batch jobs, and writes
to a sink under a checkpoint, so it can be stopped and resumed. Jobs return the
started ``StreamingQuery``; pass ``trigger={"availableNow": True}`` and use
:func:`streamlens.streaming.runner.await_completion` for a finite run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamlens import schemas
from streamlens.functions.parsing import utc_date
from streamlens.operators import quotes as q
from streamlens.operators import request_log as rl
from streamlens.operators import traffic as tr
from streamlens.operators import words
from streamlens.streaming import sinks
from streamlens.streaming.runner import FEW_GROUPS, JOIN_STATE, ROCKSDB_STATE, UNCOUNTED_STATE, start_stream


# Session setting that, when false, judges late records against the watermark of
# their own micro-batch (allowing a single stateful operator per query).
LATE_BY_CURRENT_WATERMARK = "spark.sql.streaming.statefulOperator.allowMultiple"


def traffic_records(feed: DataFrame) -> DataFrame:
    """Valid traffic records (integer count, valid time) from a JSON text stream."""
    return tr.valid_records(tr.parse_traffic(feed))


# ------------------------------------------------------------------ forwarding


def forward(df: DataFrame, out: str | None, checkpoint: str, fmt: str = "parquet",
            trigger: dict | None = None) -> StreamingQuery:
    """Append every row unchanged to a folder (``parquet``/``json``) or ``console``.

    File sinks commit each batch's files in a log under the output folder, so
    a batch replayed after a failure is never visible twice.
    """
    return start_stream(df, checkpoint=checkpoint, sink=fmt, path=out, trigger=trigger)


def tokenize_stream(lines: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append one row per token of every arriving line, tagged with its batch_no."""
    return forward(words.tokenize(lines), out, checkpoint, "parquet", trigger)


# ------------------------------------------------------------------ aggregates


def latency_stats_stream(log: DataFrame, out_root: str, checkpoint: str,
                         status: str = "400", endpoint: str = "/users",
                         trigger: dict | None = None,
                         state_partitions: int | None = FEW_GROUPS) -> StreamingQuery:
    """Running latency statistics of matching requests, in update mode.

    Each micro-batch's changed groups are written to their batch folder; read
    the final answer with :func:`streamlens.streaming.sinks.last_updates`.
    """
    stats = rl.latency_stats(rl.filter_status_endpoint(log, status, endpoint))
    return start_stream(stats, checkpoint=checkpoint, output_mode="update",
                        sink=sinks.per_batch_writer(out_root), trigger=trigger,
                        state_partitions=state_partitions, conf=ROCKSDB_STATE)


def _sorted_by(*columns: str, after=None):
    """A transform that sorts a trigger's result, once ``after`` has been applied to it."""
    return lambda result: (after(result) if after else result).orderBy(*columns)


def window_totals_stream(records: DataFrame, out_root: str, checkpoint: str,
                         duration: str, slide: str | None = None,
                         keys: tuple[str, ...] = (), watermark: str | None = None,
                         output_mode: str = "complete", sort_by_start: bool = False,
                         transform=None, trigger: dict | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Event-time window totals of ``count`` in any output mode.

    With a ``watermark``, a record is late when its window ends at or before the
    watermark of its own micro-batch (the latest event time of earlier batches
    less the delay). Spark's default, made for chains of stateful operators,
    compares with the previous batch's watermark instead, which lets late
    records through when files arrive back to back; this single-aggregate job
    selects the per-batch rule.

    * ``complete``: the whole result replaces the last one at every trigger (optionally
      sorted by window start, and optionally post-processed by ``transform``,
      such as a ranking that Spark cannot apply to a stream directly).
    * ``update``: changed windows per trigger; needs ``watermark`` to evict state.
    * ``append``: each window once, when the watermark closes it; written
      through the Parquet file sink.

    Without ``keys`` the state holds only windows: ``state_partitions=FEW_GROUPS`` then
    makes each trigger quicker.
    """
    conf = dict(ROCKSDB_STATE)
    if watermark:
        records = records.withWatermark("time", watermark)
        conf[LATE_BY_CURRENT_WATERMARK] = "false"
    totals = tr.window_totals(records, duration, slide, keys)
    if output_mode == "append":
        return start_stream(totals, checkpoint=checkpoint, output_mode="append", sink="parquet",
                            path=out_root, trigger=trigger, state_partitions=state_partitions,
                            conf=conf)
    make_writer = sinks.snapshot_writer if output_mode == "complete" else sinks.per_batch_writer
    writer = make_writer(out_root, _sorted_by("start", *keys, after=transform) if sort_by_start else transform)
    return start_stream(totals, checkpoint=checkpoint, output_mode=output_mode, sink=writer,
                        trigger=trigger, state_partitions=state_partitions, conf=conf)


def processing_time_chars(lines: DataFrame, out_root: str, checkpoint: str,
                          window: str = "5 seconds", clock: str | None = None,
                          trigger: dict | None = None,
                          state_partitions: int | None = FEW_GROUPS) -> StreamingQuery:
    """Characters received per processing-time window (complete mode).

    ``clock`` names a timestamp column to use instead of the arrival time,
    which makes the result repeatable.
    """
    stamped = lines.withColumn("_arrival", F.col(clock) if clock else F.current_timestamp())
    chars = (stamped.groupBy(F.window("_arrival", window).alias("w"))
             .agg(F.sum(F.length("value")).cast("bigint").alias("charCount"))
             .select(F.col("w.start").alias("start"), F.col("w.end").alias("end"), "charCount"))
    return start_stream(chars, checkpoint=checkpoint, output_mode="complete",
                        sink=sinks.snapshot_writer(out_root), trigger=trigger,
                        state_partitions=state_partitions, conf=ROCKSDB_STATE)


# ------------------------------------------------------------------ lateness


def kept_records_stream(records: DataFrame, out_root: str, checkpoint: str,
                        window: str = "5 minutes", delay: str = "10 minutes",
                        trigger: dict | None = None,
                        state_partitions: int | None = FEW_GROUPS) -> StreamingQuery:
    """Records per arrival file and window that Spark's watermark lets through."""
    kept = (records.withWatermark("time", delay)
            .groupBy(F.window("time", window).alias("w"), "batch_no")
            .agg(F.count(F.lit(1)).alias("kept"))
            .select(F.col("w.start").alias("start"), "batch_no", "kept"))
    return start_stream(kept, checkpoint=checkpoint, output_mode="update",
                        sink=sinks.per_batch_writer(out_root), trigger=trigger,
                        state_partitions=state_partitions,
                        conf={**ROCKSDB_STATE, LATE_BY_CURRENT_WATERMARK: "false"})


def late_records(arrived: DataFrame, out_root: str) -> DataFrame:
    """Per arrival file: its valid records, and those that the stream dropped as too late.

    ``arrived`` are the same records read as a batch, ``out_root`` is the output of
    :func:`kept_records_stream`. A file of which nothing was kept counts too.
    """
    kept = (sinks.last_updates(arrived.sparkSession, out_root, ["start", "batch_no"])
            .groupBy(F.col("batch_no").alias("of")).agg(F.sum("kept").alias("kept")))
    valid = arrived.groupBy("batch_no").agg(F.count(F.lit(1)).alias("valid_rows"))
    return (valid.join(kept, F.col("batch_no").eqNullSafe(F.col("of")), "left")
            .select("batch_no", "valid_rows",
                    (F.col("valid_rows") - F.coalesce("kept", F.lit(0))).alias("dropped_rows")))


# ------------------------------------------------------------------ quotes


def quote_reports_stream(lines: DataFrame, out_root: str, checkpoint: str, report: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch quote report: ``count_per_ticker`` or ``volume_per_date``.

    Aggregates run on each micro-batch alone, so nothing carries over.
    """
    agg = {"count_per_ticker": q.count_per_ticker, "volume_per_date": q.volume_per_date}[report]

    def transform(batch: DataFrame) -> DataFrame:
        return agg(q.valid_quotes(q.parse_quotes(batch)))

    return start_stream(lines, checkpoint=checkpoint,
                        sink=sinks.per_batch_writer(out_root, transform), trigger=trigger)


class QuoteArchiver:
    """A ``foreachBatch`` function archiving each batch's valid quotes as JSON.

    Valid quotes go to ``archive/batch_id=<id>``, malformed lines with their raw
    text to ``quarantine/batch_id=<id>``; empty outputs write nothing, and a
    retried batch overwrites its own folders.
    """

    def __init__(self, archive_root: str, quarantine_root: str | None = None):
        self.archive_root = archive_root
        self.quarantine_root = quarantine_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = q.parse_quotes(batch).persist()
        try:
            counts = parsed.agg(F.count(F.when(~F.col("malformed"), 1)).alias("good"),
                                F.count(F.when(F.col("malformed"), 1)).alias("bad")).first()
            if counts["good"]:
                sinks.write_batch(q.valid_quotes(parsed), self.archive_root, batch_id, "json")
            if self.quarantine_root and counts["bad"]:
                bad = parsed.where(F.col("malformed")).select("raw", "batch_no")
                sinks.write_batch(bad, self.quarantine_root, batch_id, "json")
        finally:
            parsed.unpersist()


ARCHIVED_QUOTE = T.StructType(list(schemas.QUOTE.fields) + [
    T.StructField("batch_no", T.IntegerType()),
    T.StructField(sinks.BATCH_ID, T.LongType()),
])


def archive_quotes_stream(lines: DataFrame, archive_root: str, checkpoint: str,
                          quarantine_root: str | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Archive valid quotes of every micro-batch to its own JSON folder."""
    return start_stream(lines, checkpoint=checkpoint,
                        sink=QuoteArchiver(archive_root, quarantine_root), trigger=trigger)


def read_archive(spark: SparkSession, archive_root: str) -> DataFrame:
    """All archived quotes with ``batch_id`` from their folder; none if no batch had a valid one."""
    if not sinks.path_exists(spark, archive_root):
        return spark.createDataFrame([], ARCHIVED_QUOTE)
    return sinks.read_batches(spark, archive_root, "json", ARCHIVED_QUOTE)


# ------------------------------------------------------------------ joins


def books_with_authors(books: DataFrame, authors: DataFrame, how: str = "inner") -> DataFrame:
    """Arriving books matched to authors; ``how='left'`` keeps every book.

    Only the streaming side can be preserved: an outer join that keeps the
    static side would need to know that no later book can still match, which a
    stream never knows, and Spark rejects it.
    """
    if how not in ("inner", "left"):
        raise ValueError("only inner joins or outer joins keeping the stream side are possible")
    b, a = books.alias("b"), authors.alias("a")
    return b.join(a, F.col("a.book_id") == F.col("b.id"), how).select(
        F.col("a.id").alias("author_id"), F.col("a.name").alias("author_name"),
        F.col("b.id").alias("book_id"), F.col("b.name").alias("book_name"),
        F.col("b.year").alias("year"), F.col("b.batch_no").alias("batch_no"))


def stream_static_join(books: DataFrame, authors: DataFrame, out: str, checkpoint: str,
                       how: str = "inner", trigger: dict | None = None) -> StreamingQuery:
    """Append each arriving book's author matches (static authors table)."""
    return forward(books_with_authors(books, authors, how), out, checkpoint, "parquet", trigger)


def stream_stream_join(authors: DataFrame, books: DataFrame, out: str, checkpoint: str,
                       trigger: dict | None = None,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Inner join of two streams; rows match whichever batches they arrive in.

    Both sides are kept in state because the records carry no event time to
    bound the wait for a partner.
    """
    a, b = authors.alias("a"), books.alias("b")
    joined = a.join(b, F.col("a.book_id") == F.col("b.id"), "inner").select(
        F.col("a.id").alias("author_id"), F.col("a.name").alias("author_name"),
        F.col("b.id").alias("book_id"), F.col("b.name").alias("book_name"),
        F.col("b.year").alias("year"), F.col("a.batch_no").alias("author_batch"),
        F.col("b.batch_no").alias("book_batch"))
    return start_stream(joined, checkpoint=checkpoint, sink="parquet", path=out, trigger=trigger,
                        state_partitions=state_partitions, conf=JOIN_STATE)


# ------------------------------------------------------------------ request monitoring


def client_sessions_stream(log: DataFrame, out: str, checkpoint: str, gap: str = "30 minutes",
                           delay: str = "10 minutes", trigger: dict | None = None,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Append each client's session once, when the watermark passes its end.

    A session goes on while requests of one IP are at most ``gap`` apart, and ends
    that long after its last one. Its state is dropped when it is emitted. ``gap`` has
    a fixed length (no months), so a session's bounds tell its first and last request.
    """
    timed = (rl.timed_requests(log).where(F.col("ip").isNotNull()).select("ip", "time")
             .withWatermark("time", delay))
    first, last = F.col("w.start"), F.col("w.end") - F.lit(gap).cast("interval")
    sessions = (timed.groupBy(F.session_window("time", gap).alias("w"), "ip")
                .agg(F.count(F.lit(1)).alias("requests"))
                .select("ip", F.col("w.start").alias("start"), F.col("w.end").alias("end"), "requests",
                        (F.unix_seconds(last) - F.unix_seconds(first)).alias("active_seconds")))
    return start_stream(sessions, checkpoint=checkpoint, output_mode="append", sink="parquet",
                        path=out, trigger=trigger, state_partitions=state_partitions,
                        conf={**UNCOUNTED_STATE, LATE_BY_CURRENT_WATERMARK: "false"})


def service_errors_stream(log: DataFrame, catalog: DataFrame, out: str, checkpoint: str,
                          window: str = "5 minutes", delay: str = "10 minutes",
                          trigger: dict | None = None,
                          state_partitions: int | None = FEW_GROUPS) -> StreamingQuery:
    """Append each service's requests and share of server errors per window, once it closes.

    ``catalog`` (endpoint, service) is static; requests to other endpoints are left out.
    """
    known = (rl.timed_requests(log).select("endpoint", "status_code", "time")
             .join(catalog.select("endpoint", "service"), "endpoint").withWatermark("time", delay))
    errors = F.count(F.when(F.col("status_code").startswith("5"), 1))
    per_window = (known.groupBy(F.window("time", window).alias("w"), "service")
                  .agg(F.count(F.lit(1)).alias("requests"), errors.alias("errors"))
                  .select("service", F.col("w.start").alias("start"), F.col("w.end").alias("end"), "requests",
                          "errors", (F.col("errors") / F.col("requests")).alias("error_share")))
    return start_stream(per_window, checkpoint=checkpoint, output_mode="append", sink="parquet",
                        path=out, trigger=trigger, state_partitions=state_partitions,
                        conf={**ROCKSDB_STATE, LATE_BY_CURRENT_WATERMARK: "false"})


# ------------------------------------------------------------------ traffic ingestion


LANDED_TRAFFIC = "id string, domain string, count int, time timestamp, batch_no int, batch_id long, event_date date"
SET_ASIDE = "value string, batch_no int, batch_id long"


def ingest_traffic_stream(lines: DataFrame, landed_root: str, aside_root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Land complete JSON traffic records by date, and set all other lines aside.

    Both outputs have a folder per micro-batch, which a replayed batch overwrites; in
    it, landed records are partitioned by ``event_date``, the UTC date of their time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = tr.parse_traffic(batch.withColumn("raw", F.col("value"))).persist()
        complete = (F.col("id").isNotNull() & F.col("domain").isNotNull()
                    & F.col("count").isNotNull() & F.col("time").isNotNull())
        try:
            (parsed.where(complete).drop("raw").withColumn("event_date", utc_date("time"))
             .write.mode("overwrite").partitionBy("event_date")
             .parquet(sinks.batch_folder(landed_root, batch_id)))
            sinks.write_batch(parsed.where(~complete).select(F.col("raw").alias("value"), "batch_no"),
                              aside_root, batch_id)
        finally:
            parsed.unpersist()

    return start_stream(lines, checkpoint=checkpoint, sink=write, trigger=trigger)


__all__ = [
    "QuoteArchiver", "archive_quotes_stream", "books_with_authors", "client_sessions_stream",
    "forward", "ingest_traffic_stream", "service_errors_stream",
    "kept_records_stream", "late_records", "latency_stats_stream", "processing_time_chars",
    "quote_reports_stream",
    "dedup_stream", "read_archive", "stream_static_join", "stream_stream_join", "tokenize_stream",
    "traffic_records", "window_totals_stream",
]


def dedup_stream(records: DataFrame, out: str, checkpoint: str, key: str = "id",
                 delay: str = "12 hours", trigger: dict | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Append each record once per ``key`` while copies arrive within ``delay``.

    A key is remembered until the watermark passes its first event time plus
    the delay, so state stays bounded; a copy arriving later than that, or a
    record behind its micro-batch's watermark, is not passed on. Records
    without a key are passed on unchanged.
    """
    conf = dict(ROCKSDB_STATE)
    conf[LATE_BY_CURRENT_WATERMARK] = "false"
    keyed = (records.where(F.col(key).isNotNull()).withWatermark("time", delay)
             .dropDuplicatesWithinWatermark([key]))
    unkeyed = records.where(F.col(key).isNull())
    return start_stream(keyed.unionByName(unkeyed), checkpoint=checkpoint, sink="parquet",
                        path=out, trigger=trigger, state_partitions=state_partitions, conf=conf)
