import datetime as dt

from streamlens.operators import quotes as q

# Made-up quote lines for the test: header, wrong widths, bad fields, boundary volume.
LINES = [
    ("Ticker,Date,Open,High,Low,Close,Adj Close,Volume", 0),
    ("NVDA,2026.1.5,1.5,2.5,1.0,2.0,2.0,1000001", 0),
    ("XAAA,2026.01.06,1.5,2.5,1.0,2.0,2.0,1000000", 0),
    ("XAAA,2026.1.7", 0),
    ("XAAA,2026.1.7,1,2,3", 1),
    ("XAAA,2026.1.7,1,2,3,4,5,6,extra", 1),
    ("XAAA.2026.1.7,1,2,3,4,5,6", 1),
    ("XAAA,2026.1.8,,2,3,4,5,6", 1),
    ("XAAA,2026.1.8,1,2,3,4,5,null", 1),
    ("NVDA,2026.1.5,1.5,2.5,1.0,2.0,2.0,1000001", 1),
]


def _parsed(spark):
    return q.parse_quotes(spark.createDataFrame(LINES, "value string, batch_no int"))


def test_only_eight_typed_fields_are_valid(spark):
    rows = _parsed(spark).collect()
    assert [r.malformed for r in rows] == [True, False, False, True, True, True, True, True, True,
                                           False]
    good = rows[1]
    assert (good.ticker, good.date, good.open, good.volume) == ("NVDA", dt.date(2026, 1, 5), 1.5,
                                                                1000001)
    assert rows[2].date == dt.date(2026, 1, 6)
    assert rows[0].ticker is None and rows[0].raw == LINES[0][0]


def test_filters_and_per_batch_reports(spark):
    valid = q.valid_quotes(_parsed(spark))
    assert q.filter_volume(valid).count() == 2
    assert q.filter_ticker(valid, "NVDA").count() == 2
    counts = {(r.batch_no, r.ticker): r["count"] for r in q.count_per_ticker(valid).collect()}
    assert counts == {(0, "NVDA"): 1, (0, "XAAA"): 1, (1, "NVDA"): 1}
    vols = {(r.batch_no, r.date): r.total_volume for r in q.volume_per_date(valid).collect()}
    assert vols[(0, dt.date(2026, 1, 5))] == 1000001


def test_return_after_a_close_of_zero_is_null(spark):
    days = spark.createDataFrame([("T", "2026-01-05", 0.0, 0), ("T", "2026-01-06", 2.0, 0), ("T", "2026-01-06", 3.0, 0)],
                                 "ticker string, date string, close double, batch_no int")
    assert [tuple(r)[2:] for r in q.daily_returns(days).orderBy("date").collect()] == [(0.0, None, None), (3.0, 0.0, None)]
