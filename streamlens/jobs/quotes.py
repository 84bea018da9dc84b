"""Quote jobs over the ``quote_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.jobs import table
from streamlens.operators import quotes as q

# DuckDB: quote lines typed, malformed ones flagged.
QUOTE_FIELDS_SQL = r"""
WITH s AS (SELECT value, batch_no, string_split(value, ',') AS f FROM quote_lines),
typed AS (
  SELECT value, batch_no, len(f) = 8 AS width_ok, f[1] AS ticker,
    CASE WHEN regexp_full_match(f[2], '\d{4}\.\d{1,2}\.\d{1,2}')
         THEN try_strptime(f[2], '%Y.%-m.%-d')::DATE END AS date,
    CASE WHEN regexp_full_match(f[3], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(f[3] AS DOUBLE) END AS open,
    CASE WHEN regexp_full_match(f[4], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(f[4] AS DOUBLE) END AS high,
    CASE WHEN regexp_full_match(f[5], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS low,
    CASE WHEN regexp_full_match(f[6], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS close,
    CASE WHEN regexp_full_match(f[7], '[+-]?(\d+(\.\d*)?|\.\d+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS adj_close,
    CASE WHEN regexp_full_match(f[8], '[+-]?\d+') THEN TRY_CAST(f[8] AS BIGINT) END AS volume
  FROM s
),
parsed AS (
  SELECT *, NOT coalesce(width_ok AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
                AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL
                AND volume IS NOT NULL, FALSE) AS malformed
  FROM typed
)
"""


def parse_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote lines typed into eight fields, malformed lines flagged."""
    return q.parse_quotes(table(spark, data_dir, "quote_lines"))


PARSE_QUOTES_SQL = QUOTE_FIELDS_SQL + """
SELECT
  CASE WHEN NOT malformed THEN ticker END AS ticker, CASE WHEN NOT malformed THEN date END AS date,
  CASE WHEN NOT malformed THEN open END AS open, CASE WHEN NOT malformed THEN high END AS high,
  CASE WHEN NOT malformed THEN low END AS low, CASE WHEN NOT malformed THEN close END AS close,
  CASE WHEN NOT malformed THEN adj_close END AS adj_close,
  CASE WHEN NOT malformed THEN volume END AS volume,
  batch_no, malformed, value AS raw
FROM parsed
"""

_VALID = """
SELECT ticker, date, open, high, low, close, adj_close, volume, batch_no
FROM parsed WHERE NOT malformed
"""


def quotes_filter_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes of NVDA."""
    return q.filter_ticker(q.valid_quotes(q.parse_quotes(table(spark, data_dir, "quote_lines"))),
                           "NVDA")


QUOTES_FILTER_TICKER_SQL = QUOTE_FIELDS_SQL + _VALID + " AND ticker = 'NVDA'"


def quotes_filter_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes with volume above one million."""
    return q.filter_volume(q.valid_quotes(q.parse_quotes(table(spark, data_dir, "quote_lines"))),
                           1_000_000)


QUOTES_FILTER_VOLUME_SQL = QUOTE_FIELDS_SQL + _VALID + " AND volume > 1000000"


def quote_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close daily return per ticker from the valid quotes."""
    return q.daily_returns(q.valid_quotes(q.parse_quotes(table(spark, data_dir, "quote_lines"))))


QUOTE_DAILY_RETURNS_SQL = QUOTE_FIELDS_SQL + """
, days AS (
  SELECT ticker, date, arg_max(close, batch_no) AS close FROM parsed WHERE NOT malformed
  GROUP BY ticker, date
)
SELECT ticker, date, close, lag(close) OVER w AS prev_close,
       close / lag(close) OVER w - 1.0 AS daily_return
FROM days WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""


def quote_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly open, high, low, close and volume per ticker."""
    return q.weekly_bars(q.parse_quotes(table(spark, data_dir, "quote_lines")))


QUOTE_WEEKLY_BARS_SQL = QUOTE_FIELDS_SQL + """
, days AS (
  SELECT * FROM parsed WHERE NOT malformed
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_no DESC NULLS LAST, value DESC) = 1
)
SELECT ticker, CAST(date_trunc('week', date) AS DATE) AS week_start, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS days
FROM days GROUP BY ALL
"""
