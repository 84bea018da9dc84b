import datetime as dt
import os

from pyspark.sql import functions as F

from streamlens import schemas
from streamlens.functions.parsing import iso_utc_timestamp
from streamlens.operators import traffic as tr
from streamlens.sources import streams as src
from streamlens.streaming import jobs as sj
from streamlens.streaming import sinks
from streamlens.streaming.runner import await_completion, stop_after_batches
from tests.replay import AVAILABLE_NOW, arrivals

# Made-up late-arriving counts, one per arrival file, out of time order.
LATE = ["09:08", "08:59", "08:45", "08:54", "08:55", "09:19", "09:11", "09:07", "09:04"]


def _traffic_dir(spark, scratch):
    rows = [(f"r{k}", "d.example", 1, f"2026-03-02 {t}:00", k) for k, t in enumerate(LATE)]
    return arrivals(spark, rows, "id string, domain string, count int, time string, batch_no int",
                    os.path.join(scratch, "in"))


def _records(spark, path):
    raw = src.json_dir_stream(spark, path, schemas.with_batch_no(schemas.TRAFFIC_RECORD), 1)
    return tr.valid_records(raw.withColumn("time", iso_utc_timestamp("time")))


def test_watermark_update_mode_drops_rows_of_closed_windows(spark, scratch):
    path = _traffic_dir(spark, scratch)
    out = os.path.join(scratch, "out")
    q = sj.window_totals_stream(_records(spark, path), out, os.path.join(scratch, "ck"),
                                "5 minutes", watermark="10 minutes", output_mode="update",
                                trigger=AVAILABLE_NOW, state_partitions=2)
    await_completion(q, 300)
    got = {r.start.strftime("%H:%M"): r.total_count
           for r in sinks.last_updates(spark, out, ["start"]).collect()}
    assert got == {"09:05": 2, "08:55": 2, "09:15": 1, "09:10": 1}


def test_append_mode_emits_only_closed_windows(spark, scratch):
    path = _traffic_dir(spark, scratch)
    out = os.path.join(scratch, "out")
    q = sj.window_totals_stream(_records(spark, path), out, os.path.join(scratch, "ck"),
                                "5 minutes", watermark="10 minutes", output_mode="append",
                                trigger=AVAILABLE_NOW, state_partitions=2)
    await_completion(q, 300)
    got = {r.start.strftime("%H:%M"): r.total_count for r in spark.read.parquet(out).collect()}
    assert got == {"08:55": 2}


def _late(spark, path, out):
    arrived = spark.read.schema(schemas.with_batch_no(schemas.TRAFFIC_RECORD)).json(path)
    arrived = tr.valid_records(arrived.withColumn("time", iso_utc_timestamp("time")))
    return sorted(tuple(r) for r in sj.late_records(arrived, out).collect())


def test_late_records_are_those_that_the_watermark_drops(spark, scratch):
    path = _traffic_dir(spark, scratch)
    out = os.path.join(scratch, "out")
    await_completion(sj.kept_records_stream(_records(spark, path), out, os.path.join(scratch, "ck"),
                                            trigger=AVAILABLE_NOW, state_partitions=2), 300)
    assert _late(spark, path, out) == [(k, 1, d) for k, d in enumerate([0, 0, 1, 1, 0, 0, 0, 0, 1])]


def test_complete_mode_totals_equal_batch_result(spark, scratch):
    path = _traffic_dir(spark, scratch)
    out = os.path.join(scratch, "out")
    q = sj.window_totals_stream(_records(spark, path), out, os.path.join(scratch, "ck"),
                                "1 hour", output_mode="complete", sort_by_start=True,
                                trigger=AVAILABLE_NOW, state_partitions=2)
    await_completion(q, 300)
    got = [(r.start.hour, r.total_count) for r in sinks.latest_snapshot(spark, out).collect()]
    assert sorted(got) == [(8, 4), (9, 5)]


def test_state_has_no_more_partitions_than_cores_and_is_computed_once_per_batch(spark, scratch):
    path = _traffic_dir(spark, scratch)
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        q = sj.window_totals_stream(_records(spark, path), os.path.join(scratch, "out"), os.path.join(scratch, "ck"),
                                    "1 hour", output_mode="complete", sort_by_start=True, trigger=AVAILABLE_NOW)
        await_completion(q, 300)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    state = q.lastProgress["stateOperators"][0]
    assert state["numShufflePartitions"] == spark.sparkContext.defaultParallelism
    # Each further read of a batch's result would update the state's rows again.
    assert (state["numRowsTotal"], state["numRowsUpdated"]) == (2, 1)


def test_restart_neither_loses_nor_repeats_rows(spark, scratch):
    rows = [(i, f"v{i}", i % 6) for i in range(60)]
    path = arrivals(spark, rows, "id long, v string, batch_no int", os.path.join(scratch, "in"),
                    "parquet")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    schema = "id long, v string, batch_no int"

    def stream():
        return src.parquet_dir_stream(spark, path, spark.createDataFrame([], schema).schema, 1)

    first = sj.forward(stream(), out, ck, "parquet", {"processingTime": "0 seconds"})
    stop_after_batches(first, 2, 120)
    await_completion(sj.forward(stream(), out, ck, "parquet", AVAILABLE_NOW), 300)
    got = sorted(r.id for r in spark.read.parquet(out).collect())
    assert got == list(range(60))


def test_quote_reports_do_not_carry_over(spark, scratch):
    lines = [("Ticker,Date,Open,High,Low,Close,Adj Close,Volume", 0),
             ("NVDA,2026.1.5,1,2,1,2,2,10", 0), ("NVDA,2026.1.5,1,2,1,2,2,10", 1),
             ("bad line", 2)]
    path = arrivals(spark, lines, "value string, batch_no int", os.path.join(scratch, "in"), "text")
    stream = src.text_dir_stream(spark, path, max_files_per_trigger=1)
    out = os.path.join(scratch, "out")
    await_completion(sj.quote_reports_stream(stream, out, os.path.join(scratch, "ck"),
                                             "count_per_ticker", AVAILABLE_NOW), 300)
    got = sorted((r.batch_no, r.ticker, r["count"]) for r in sinks.read_batches(spark, out).collect())
    assert got == [(0, "NVDA", 1), (1, "NVDA", 1)]


def test_archive_writes_one_folder_per_non_empty_batch(spark, scratch):
    lines = [("NVDA,2026.1.5,1,2,1,2,2,10", 0), ("Ticker,Date", 1), ("AAA,2026.1.6,1,2,1,2,2,5", 2)]
    path = arrivals(spark, lines, "value string, batch_no int", os.path.join(scratch, "in"), "text")
    stream = src.text_dir_stream(spark, path, max_files_per_trigger=1)
    out = os.path.join(scratch, "out")
    await_completion(sj.archive_quotes_stream(stream, out, os.path.join(scratch, "ck"),
                                              os.path.join(scratch, "bad"), AVAILABLE_NOW), 300)
    assert sorted(os.listdir(out)) == ["batch_id=0", "batch_id=2"]
    rows = sorted((r.ticker, r.date, r.batch_no, r.batch_id) for r in sj.read_archive(spark, out).collect())
    assert rows == [("AAA", dt.date(2026, 1, 6), 2, 2), ("NVDA", dt.date(2026, 1, 5), 0, 0)]


def test_stream_stream_join_matches_across_batches(spark, scratch):
    authors = [(1, "a1", 10, 0), (2, "a2", 11, 2), (3, "a3", None, 0)]
    books = [(10, "b10", 2000, 2), (11, "b11", None, 0)]
    a_path = arrivals(spark, authors, "id long, name string, book_id long, batch_no int",
                      os.path.join(scratch, "a"))
    b_path = arrivals(spark, books, "id long, name string, year long, batch_no int",
                      os.path.join(scratch, "b"))
    a = src.json_dir_stream(spark, a_path, schemas.with_batch_no(schemas.AUTHOR), 1)
    b = src.json_dir_stream(spark, b_path, schemas.with_batch_no(schemas.BOOK), 1)
    out = os.path.join(scratch, "out")
    await_completion(sj.stream_stream_join(a, b, out, os.path.join(scratch, "ck"),
                                           AVAILABLE_NOW, 2), 300)
    got = sorted((r.author_id, r.book_id, r.author_batch, r.book_batch)
                 for r in spark.read.parquet(out).collect())
    assert got == [(1, 10, 0, 2), (2, 11, 2, 0)]


def test_static_outer_join_keeps_every_book(spark, scratch):
    books = [(10, "b10", 2000, 0), (12, "b12", 1999, 1)]
    path = arrivals(spark, books, "id long, name string, year long, batch_no int",
                    os.path.join(scratch, "b"))
    authors = spark.createDataFrame([(1, "a1", 10), (2, "a2", 10), (3, "a3", 99)],
                                    "id long, name string, book_id long")
    stream = src.json_dir_stream(spark, path, schemas.with_batch_no(schemas.BOOK), 1)
    out = os.path.join(scratch, "out")
    await_completion(sj.stream_static_join(stream, authors, out, os.path.join(scratch, "ck"),
                                           "left", AVAILABLE_NOW), 300)
    got = sorted((r.book_id, r.author_id) for r in spark.read.parquet(out).collect())
    assert got == [(10, 1), (10, 2), (12, None)]
    try:
        sj.books_with_authors(stream, authors, "right")
    except ValueError:
        pass
    else:
        raise AssertionError("keeping the static side must be refused")


def test_processing_time_windows_are_five_seconds(spark, scratch):
    lines = [("abc", 0), ("de", 1)]
    path = arrivals(spark, lines, "value string, batch_no int", os.path.join(scratch, "in"), "text")
    stream = src.text_dir_stream(spark, path, max_files_per_trigger=1)
    out = os.path.join(scratch, "out")
    await_completion(sj.processing_time_chars(stream, out, os.path.join(scratch, "ck"),
                                              trigger=AVAILABLE_NOW, state_partitions=2), 300)
    rows = sinks.latest_snapshot(spark, out).select(
        (F.unix_seconds("end") - F.unix_seconds("start")).alias("w"), "charCount").collect()
    assert {r.w for r in rows} == {5}
    assert sum(r.charCount for r in rows) == 5


def _interrupted(start, stop_after: int):
    """Run a job for ``stop_after`` micro-batches, stop it, then resume to the end."""
    first = start({"processingTime": "0 seconds"})
    stop_after_batches(first, stop_after, 120)
    await_completion(start(AVAILABLE_NOW), 300)


def test_watermark_window_resumes_without_loss(spark, scratch):
    path = _traffic_dir(spark, scratch)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def start(trigger):
        return sj.window_totals_stream(_records(spark, path), out, ck, "5 minutes",
                                       watermark="10 minutes", output_mode="update",
                                       trigger=trigger, state_partitions=2)

    _interrupted(start, 4)
    got = {r.start.strftime("%H:%M"): r.total_count
           for r in sinks.last_updates(spark, out, ["start"]).collect()}
    assert got == {"09:05": 2, "08:55": 2, "09:15": 1, "09:10": 1}


def test_stream_stream_join_resumes_without_loss_or_repeats(spark, scratch):
    authors = [(i, f"a{i}", i % 7, i % 4) for i in range(40)]
    books = [(b, f"b{b}", 2000 + b, (b + 2) % 4) for b in range(7)]
    a_path = arrivals(spark, authors, "id long, name string, book_id long, batch_no int",
                      os.path.join(scratch, "a"))
    b_path = arrivals(spark, books, "id long, name string, year long, batch_no int",
                      os.path.join(scratch, "b"))
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def start(trigger):
        a = src.json_dir_stream(spark, a_path, schemas.with_batch_no(schemas.AUTHOR), 1)
        b = src.json_dir_stream(spark, b_path, schemas.with_batch_no(schemas.BOOK), 1)
        return sj.stream_stream_join(a, b, out, ck, trigger, 2)

    _interrupted(start, 2)
    got = sorted((r.author_id, r.book_id) for r in spark.read.parquet(out).collect())
    assert got == sorted((i, i % 7) for i in range(40))


def test_archive_resumes_without_duplicates(spark, scratch):
    lines = [(f"T{k},2026.1.{k + 1},1,2,1,2,2,{k}", k) for k in range(6)] * 2
    path = arrivals(spark, lines, "value string, batch_no int", os.path.join(scratch, "in"), "text")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def start(trigger):
        stream = src.text_dir_stream(spark, path, max_files_per_trigger=1)
        return sj.archive_quotes_stream(stream, out, ck, None, trigger)

    _interrupted(start, 3)
    got = sorted((r.ticker, r.batch_no) for r in sj.read_archive(spark, out).collect())
    assert got == sorted((f"T{k}", k) for k in range(6) for _ in range(2))


def test_spark_refuses_outer_join_keeping_static_side(spark, scratch):
    books = [(10, "b10", 2000, 0)]
    path = arrivals(spark, books, "id long, name string, year long, batch_no int",
                    os.path.join(scratch, "b"))
    stream = src.json_dir_stream(spark, path, schemas.with_batch_no(schemas.BOOK), 1)
    authors = spark.createDataFrame([(1, "a1", 10)], "id long, name string, book_id long")
    joined = authors.join(stream, authors["book_id"] == stream["id"], "left")
    try:
        q = joined.writeStream.format("noop").option(
            "checkpointLocation", os.path.join(scratch, "ck")).start()
    except Exception as err:
        assert "outer" in str(err).lower() or "not supported" in str(err).lower()
    else:
        q.stop()
        raise AssertionError("Spark accepted a static-side outer join on a stream")


def test_late_records_after_a_restart(spark, scratch):
    path = _traffic_dir(spark, scratch)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def start(trigger):
        return sj.kept_records_stream(_records(spark, path), out, ck, trigger=trigger, state_partitions=2)

    _interrupted(start, 4)
    assert [d for *_, d in _late(spark, path, out)] == [0, 0, 1, 1, 0, 0, 0, 0, 1]


def test_complete_mode_keeps_the_newest_result_after_a_restart(spark, scratch):
    path = _traffic_dir(spark, scratch)
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")

    def start(trigger):
        return sj.window_totals_stream(_records(spark, path), out, ck, "1 hour",
                                       output_mode="complete", trigger=trigger, state_partitions=2)

    _interrupted(start, 4)
    assert len([d for d in os.listdir(out) if d.startswith("batch_id=")]) <= 2  # one for each start
    got = sorted((r.start.hour, r.total_count) for r in sinks.latest_snapshot(spark, out).collect())
    assert got == [(8, 4), (9, 5)]


def test_archive_without_valid_quotes_is_empty(spark, scratch):
    assert sj.read_archive(spark, os.path.join(scratch, "never-written")).count() == 0


def _brute_force_dedup(rows, delay_s):
    """Expected output of a within-watermark de-duplication, batch by batch."""
    kept, first_seen, max_time = [], {}, None
    for k in sorted({r[4] for r in rows}):
        wm = None if max_time is None else max_time - delay_s
        batch = [r for r in rows if r[4] == k]
        for rid, _, _, t, _ in batch:
            if wm is not None and t <= wm:
                continue
            alive = rid in first_seen and (wm is None or first_seen[rid] + delay_s > wm)
            if alive:
                continue
            first_seen[rid] = t
            kept.append((rid, t))
        batch_max = max(r[3] for r in batch)
        max_time = batch_max if max_time is None else max(max_time, batch_max)
    return sorted(kept)


def test_dedup_stream_matches_brute_force(spark, scratch):
    base = 1772409600
    # Made-up deliveries: copies in later files, a copy after its key expired, a late record.
    plan = [("a", 0, 0), ("b", 600, 0), ("a", 0, 1), ("c", 7200, 1), ("b", 600, 2),
            ("d", 9000, 2), ("e", 20000, 3), ("a", 0, 4), ("f", 30000, 4)]
    rows = [(rid, "d.example", 1, base + t, k) for rid, t, k in plan]
    df_rows = [(rid, d, c, dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"), k)
               for rid, d, c, t, k in rows]
    path = arrivals(spark, df_rows, "id string, domain string, count int, time string, batch_no int",
                    os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    await_completion(sj.dedup_stream(_records(spark, path), out, os.path.join(scratch, "ck"),
                                     delay="1 hour", trigger=AVAILABLE_NOW, state_partitions=2), 300)
    got = sorted((r.id, r.s) for r in spark.read.parquet(out)
                 .select("id", F.unix_seconds("time").alias("s")).collect())
    assert got == _brute_force_dedup(rows, 3600)


def test_sessions_are_emitted_once_when_closed(spark, scratch):
    # Made-up requests: one client comes back within the gap, one too late, one row without a client.
    rows = [("a", "10:00:00", 0), ("a", "10:30:00", 0), ("b", "10:05:00", 0), (None, "10:00:00", 0),
            ("b", "10:35:01", 1), ("a", "12:00:00", 2), ("a", "09:00:00", 3)]
    path = arrivals(spark, [(ip, f"2026-03-02 {t}", k) for ip, t, k in rows],
                    "ip string, timestamp string, batch_no int", os.path.join(scratch, "in"))
    stream = src.json_dir_stream(spark, path, "ip string, timestamp string, batch_no int", 1)
    out = os.path.join(scratch, "out")
    await_completion(sj.client_sessions_stream(stream, out, os.path.join(scratch, "ck"),
                                               trigger=AVAILABLE_NOW, state_partitions=2), 300)
    got = sorted((r.ip, r.start.strftime("%H:%M:%S"), r.end.strftime("%H:%M:%S"), r.requests, r.active_seconds)
                 for r in spark.read.parquet(out).collect())
    assert got == [("a", "10:00:00", "11:00:00", 2, 1800), ("b", "10:05:00", "10:35:00", 1, 0),
                   ("b", "10:35:01", "11:05:01", 1, 0)]


def test_ingest_lands_complete_records_and_keeps_all_others(spark, scratch):
    # Made-up lines: complete, with white space, without a domain, with a count in quotes, two objects, no JSON.
    good = '{"id": "1", "domain": "d", "count": 2, "time": "2026-03-02 23:59:59"}'
    lines = [good, f" {good} ", good.replace('"domain": "d", ', ""), good.replace("2,", '"2",', 1), good + good, "x"]
    path = arrivals(spark, [(v, k % 2) for k, v in enumerate(lines)], "value string, batch_no int",
                    os.path.join(scratch, "in"), "text")
    landed, aside = os.path.join(scratch, "landed"), os.path.join(scratch, "aside")

    def start(trigger):
        stream = src.text_dir_stream(spark, path, max_files_per_trigger=1)
        return sj.ingest_traffic_stream(stream, landed, aside, os.path.join(scratch, "ck"), trigger)

    _interrupted(start, 1)
    rows = spark.read.schema(sj.LANDED_TRAFFIC).parquet(landed).collect()
    assert [(r.id, r["count"], str(r.event_date)) for r in rows] == [("1", 2, "2026-03-02")] * 2
    assert sorted(r.value for r in spark.read.schema(sj.SET_ASIDE).parquet(aside).collect()) == sorted(lines[2:])


def test_state_of_few_groups_has_few_partitions(spark, scratch):
    q = sj.kept_records_stream(_records(spark, _traffic_dir(spark, scratch)), os.path.join(scratch, "out"),
                               os.path.join(scratch, "ck"), trigger=AVAILABLE_NOW)
    await_completion(q, 300)
    assert q.lastProgress["stateOperators"][0]["numShufflePartitions"] == 2


def test_local_checkpoints_hold_one_checksum_per_file(spark, scratch):
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    records = _records(spark, _traffic_dir(spark, scratch))
    await_completion(sj.window_totals_stream(records, out, ck, "1 hour", trigger=AVAILABLE_NOW, state_partitions=2), 300)
    names = [n for _, _, files in os.walk(os.path.join(ck, "state")) for n in files]
    # Hadoop's checksums are hidden files.
    assert any(n.endswith(".changelog") for n in names)
    assert not [n for n in names if n.endswith(".crc") and not n.startswith(".")]
