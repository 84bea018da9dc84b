"""Daily stock quotes from CSV text lines.

A line is a valid quote when it splits on commas into exactly eight fields:
ticker, a ``yyyy.M.d`` date, five decimal prices and an integer volume. Headers
and every other line are malformed and set aside, never fatal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.parsing import decimal_number, integer_number, quote_date
from streamlens.schemas import QUOTE_FIELDS

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")


def parse_quotes(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed quote fields, ``malformed`` and ``raw``; other columns are kept.

    Typed fields are all NULL on a malformed line.
    """
    raw = F.col(value_col)
    parts = F.split(raw, ",", -1)
    typed = {
        "ticker": F.get(parts, 0),
        "date": quote_date(F.get(parts, 1)),
        **{name: decimal_number(F.get(parts, i + 2)) for i, name in enumerate(PRICE_FIELDS)},
        "volume": integer_number(F.get(parts, 7)),
    }
    valid = F.size(parts) == 8
    for name in QUOTE_FIELDS[1:]:
        valid = valid & typed[name].isNotNull()
    others = [c for c in lines.columns if c != value_col]
    fields = F.struct(*[typed[n].alias(n) for n in QUOTE_FIELDS],
                      F.coalesce(valid, F.lit(False)).alias("_valid"), raw.alias("raw"))
    # Spark moves no filter below inline, so each line is parsed once.
    staged = lines.select(F.inline(F.array(fields)), *others)
    ok = F.col("_valid")
    return staged.select(*[F.when(ok, F.col(n)).alias(n) for n in QUOTE_FIELDS],
                         *others, (~ok).alias("malformed"), "raw")


def valid_quotes(parsed: DataFrame) -> DataFrame:
    """Valid quotes only, without the parsing columns."""
    return parsed.where(~F.col("malformed")).drop("malformed", "raw")


def filter_ticker(quotes: DataFrame, ticker: str = "NVDA") -> DataFrame:
    """Quotes of one ticker, exact text."""
    return quotes.where(F.col("ticker") == F.lit(ticker))


def filter_volume(quotes: DataFrame, above: int = 1_000_000) -> DataFrame:
    """Quotes whose volume is strictly above ``above``."""
    return quotes.where(F.col("volume") > F.lit(above))


def count_per_ticker(quotes: DataFrame, keys: tuple[str, ...] = ("batch_no",)) -> DataFrame:
    """Quote rows per ticker (and the given batch keys)."""
    return quotes.groupBy(*keys, "ticker").agg(F.count(F.lit(1)).alias("count"))


def volume_per_date(quotes: DataFrame, keys: tuple[str, ...] = ("batch_no",)) -> DataFrame:
    """Total traded volume per date (and the given batch keys)."""
    return (quotes.groupBy(*keys, "date")
            .agg(F.sum("volume").cast("bigint").alias("total_volume")))


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Close-to-close return of each ticker's trading days.

    A day delivered more than once takes the close of its latest delivery, the
    higher one if that holds two; after a close of 0 there is no return. The
    per-ticker ordering runs over one row per trading day.
    """
    from pyspark.sql import Window

    days = (quotes.groupBy("ticker", "date")
            .agg(F.max_by("close", F.struct("batch_no", "close")).alias("close")))
    w = Window.partitionBy("ticker").orderBy("date")
    prev = F.lag("close").over(w)
    return days.select("ticker", "date", "close", prev.alias("prev_close"),
                       (F.try_divide(F.col("close"), prev) - F.lit(1.0)).alias("daily_return"))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """One row per ticker and day: of its latest delivery (batch_no), the greatest text (raw)."""
    fields = [c for c in quotes.columns if c not in ("ticker", "date")]
    return (quotes.groupBy("ticker", "date")
            .agg(F.max_by(F.struct(*fields), F.struct("batch_no", "raw")).alias("latest")).select("ticker", "date", "latest.*"))


def weekly_bars(parsed: DataFrame) -> DataFrame:
    """Weekly open, high, low, close and volume per ticker, weeks beginning on Monday.

    ``parsed`` comes from :func:`parse_quotes`. A day delivered more than once counts
    once: its latest delivery, then the greatest text.
    """
    days = latest_quotes(parsed.where(~F.col("malformed")))
    return (days.groupBy("ticker", F.trunc("date", "week").alias("week_start"))
            .agg(F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
                 F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("days")))
