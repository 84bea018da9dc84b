import datetime as dt

from pyspark.sql import functions as F

from streamlens.operators import traffic as tr
from streamlens.plans import physical_plan

# Made-up traffic records for the test: bad JSON, wrong types, bad times, boundaries, ties.
FEED = [
    ('{"id": "a", "domain": "x.example", "count": 5, "time": "2026-03-02 00:59:59"}', 0),
    ('{"id": "b", "domain": "y.example", "count": 5, "time": "2026-03-02T01:00:00"}', 0),
    ('{"id": "c", "domain": "x.example", "count": "7", "time": "2026-03-02 01:10:00"}', 0),
    ('{"id": "d", "domain": "x.example", "count": null, "time": "2026-03-02 01:10:00"}', 1),
    ('{"id": "e", "domain": "x.example", "count": 2, "time": "yesterday"}', 1),
    ('{"id": "f", "domain": "z.example", "count": 3, "time": "2026-03-02 01:30:00", "agent": "q"}', 1),
    ('{"id": "g", "domain": "y.example", "count": 3, "time": "2026-03-02 01:40:00"', 1),
    ('{"id": "a", "domain": "x.example", "count": 5, "time": "2026-03-02 00:59:59"}', 2),
    ('{"id": "h", "count": 4, "time": "2026-03-02 01:45:00"}', 2),
]


def _feed(spark):
    return spark.createDataFrame(FEED, "value string, batch_no int")


def test_parse_and_valid_records(spark):
    parsed = tr.parse_traffic(_feed(spark)).collect()
    assert parsed[2]["count"] is None and parsed[2].id == "c"
    assert parsed[4].time is None
    assert parsed[6].id is None and parsed[6].domain is None
    assert tr.valid_records(tr.parse_traffic(_feed(spark))).count() == 5


def test_tumbling_and_sliding_windows(spark):
    rec = tr.valid_records(tr.parse_traffic(_feed(spark)))
    hourly = {r.start: r.total_count for r in tr.window_totals(rec, "1 hour").collect()}
    assert hourly == {dt.datetime(2026, 3, 2, 0, 0): 10, dt.datetime(2026, 3, 2, 1, 0): 12}
    sliding = {r.start: r.total_count for r in tr.window_totals(rec, "2 hours", "1 hour").collect()}
    assert sliding == {dt.datetime(2026, 3, 1, 23, 0): 10, dt.datetime(2026, 3, 2, 0, 0): 22,
                       dt.datetime(2026, 3, 2, 1, 0): 12}


def test_top_domain_keeps_ties(spark):
    rec = tr.valid_records(tr.parse_traffic(_feed(spark)))
    top = tr.top_domain_per_window(tr.domain_hour_totals(rec)).collect()
    got = sorted((r.start.hour, r.domain, r.total_count) for r in top)
    assert got == [(0, "x.example", 10), (1, "y.example", 5)]


def test_duplicate_report(spark):
    rows = tr.duplicate_report(_feed(spark)).collect()
    assert [(r.id, r.copies, r.distinct_texts, r.first_batch, r.last_batch) for r in rows] == \
        [("a", 2, 1, 0, 2)]


def test_window_functions_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rec = tr.valid_records(tr.parse_traffic(_feed(spark)))
        starts = sorted(r.s for r in tr.window_totals(rec, "1 hour")
                        .select(F.unix_seconds("start").alias("s")).collect())
        assert starts == [1772409600, 1772413200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parser_takes_only_one_object_with_fields_of_the_right_type(spark):
    # Made-up records, most of them broken on purpose.
    good = '{"id": "a", "domain": "d", "count": 5, "time": "2026-03-02 00:00:00"}'
    bad = ["", "[" + good + "]", good + " x", good + ", " + good, good.replace('"', "'"), "null", "5", None]
    rows = [(v,) for v in [good, '{"id": 5, "domain": {"x": 1}, "count": "5", "time": 7}', *bad]]
    got = tr.parse_traffic(spark.createDataFrame(rows, "value string")).collect()
    assert got[0].id == "a" and got[0]["count"] == 5 and got[0].time is not None
    assert all(tuple(r) == (None,) * 4 for r in got[1:])


def test_domain_growth_cleans_names_and_compares_calendar_days(spark):
    day = lambda d: dt.datetime(2026, 3, d, 23, 59, 59)
    # Made up for the test: one domain in two spellings, a gap of a day, and no domain at all.
    rows = [(" X.example", 4, day(2)), ("x.example ", 1, day(3)), ("x.example", 2, day(3)), ("x.example", 5, day(5)),
            ("y.example", 1, day(3)), ("  ", 9, day(3)), (None, 9, day(3)), ("z.example", 0, day(7))]
    got = tr.daily_domain_growth(spark.createDataFrame(rows, "domain string, count int, time timestamp")).collect()
    assert sorted((r.domain, r.date.day, *r[2:]) for r in got) == [
        ("x.example", 2, 4, 1.0, 0, 4), ("x.example", 3, 3, 0.75, 4, -1), ("x.example", 5, 5, 1.0, 0, 5),
        ("y.example", 3, 1, 0.25, 0, 1), ("z.example", 7, 0, None, 0, 0)]


def test_totals_read_each_time_once(spark):
    feed = spark.createDataFrame([('{"id": "a", "domain": "d.example", "count": 1, "time": "2026-03-02 00:00:00"}', 0)],
                                 "value string, batch_no int")
    plan = physical_plan(tr.window_totals(tr.valid_records(tr.parse_traffic(feed)), "1 hour"), "simple")
    assert plan.count("gettimestamp(") == 1
