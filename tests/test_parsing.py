import datetime as dt

from pyspark.sql import functions as F

from streamlens.functions import parsing as p


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr("s").alias("x")).first()["x"]


def test_iso_time_accepts_space_and_t(spark):
    for text in ("2026-03-02 01:02:03", "2026-03-02T01:02:03"):
        ts = spark.createDataFrame([(text,)], "s string").select(
            F.unix_seconds(p.iso_utc_timestamp("s")).alias("x")).first()["x"]
        assert ts == int(dt.datetime(2026, 3, 2, 1, 2, 3, tzinfo=dt.timezone.utc).timestamp())


def test_iso_time_rejects_bad_text(spark):
    for text in ("", "-", "n/a", "2026-02-30 00:00:00", "2026-3-2 01:02:03", "02/Mar/2026:10:11:12",
                 "2026-03-02 24:00:00", None):
        assert _one(spark, p.iso_utc_timestamp, text) is None, text


def test_iso_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("2026-03-02 23:59:00",)], "s string").select(
            p.utc_hour(p.iso_utc_timestamp("s")).alias("h"),
            p.utc_minute(p.iso_utc_timestamp("s")).alias("m"))
        assert tuple(df.first()) == (23, 59)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_access_time_exact_month_case_and_unpadded(spark):
    ok = _one(spark, p.access_log_utc_timestamp, "5/Mar/2026:1:2:3")
    assert ok is not None
    for bad in ("05/mar/2026:01:02:03", "00/Mar/2026:01:02:03", "05/Mrz/2026:01:02:03",
                "32/Mar/2026:01:02:03", "05/Mar/2026:25:02:03"):
        assert _one(spark, p.access_log_utc_timestamp, bad) is None, bad


def test_numbers_and_dates(spark):
    assert _one(spark, p.decimal_number, "12.50000000") == 12.5
    assert _one(spark, p.decimal_number, "") is None
    assert _one(spark, p.decimal_number, "NaN") is None
    assert _one(spark, p.integer_number, "1000000") == 1_000_000
    for end in ("\r", "\n", "\r\n"):
        assert _one(spark, p.integer_number, "1000" + end) is None
        assert _one(spark, p.decimal_number, "1.5" + end) is None
    assert _one(spark, p.integer_number, "null") is None
    assert _one(spark, p.integer_number, "99999999999999999999") is None
    assert _one(spark, p.quote_date, "2026.1.5") == dt.date(2026, 1, 5)
    assert _one(spark, p.quote_date, "2026.01.05") == dt.date(2026, 1, 5)
    assert _one(spark, p.quote_date, "Date") is None


def test_split_on_spaces_keeps_empty_tokens(spark):
    assert _one(spark, p.split_on_spaces, "") == [""]
    assert _one(spark, p.split_on_spaces, " a  b\tc ") == ["", "a", "", "b\tc", ""]
