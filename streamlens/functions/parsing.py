"""Column expressions that turn raw text into typed values.

Every function here returns a ``Column`` built only from Spark built-ins, so the
expressions stay inside whole-stage code generation and work the same on batch
and streaming DataFrames. Nothing depends on the session time zone: text times
are read as UTC by appending an explicit offset before parsing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a raw log line: space, tab, CR, LF.
LINE_TRIM_CHARS = " \t\r\n"

# Field separator of the raw access-log format (a regex: the pipe is escaped).
ACCESS_LOG_SEPARATOR = r" \| "

# English month abbreviations accepted in access-log times, exact case.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# yyyy-MM-dd HH:mm:ss with a space or a T between date and time.
ISO_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"

# d/MMM/yyyy:H:m:s, day, hour, minute and second optionally unpadded.
ACCESS_TIME_REGEX = (r"^\d{1,2}/(" + "|".join(MONTH_ABBREVIATIONS)
                     + r")/\d{4}:\d{1,2}:\d{1,2}:\d{1,2}$")

# Quote dates: yyyy.M.d, padding optional.
QUOTE_DATE_REGEX = r"^\d{4}\.\d{1,2}\.\d{1,2}$"

# Plain decimal numbers (prices) and integers (volumes) as written in quote files.
# Unlike $, \z doesn't allow a line end after the number.
DECIMAL_REGEX = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
INTEGER_REGEX = r"^[+-]?\d+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (space or ``T``) as a UTC timestamp.

    Anything else, including impossible calendar times and NULL, gives NULL.
    """
    text = _col(c)
    normalized = F.concat(F.regexp_replace(text, "T", " "), F.lit("Z"))
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(ISO_TIME_REGEX), parsed)


def utc_date(c: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def access_log_utc_timestamp(c: str | Column) -> Column:
    """Parse an access-log time ``d/MMM/yyyy:H:m:s`` as a UTC timestamp.

    Month names must be English abbreviations in exact case; anything else,
    including impossible dates, gives NULL.
    """
    text = _col(c)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("d/MMM/yyyy:H:m:sX"))
    return F.when(text.rlike(ACCESS_TIME_REGEX), parsed)


def quote_date(c: str | Column) -> Column:
    """Parse a quote date ``yyyy.M.d`` into a DATE, NULL when invalid."""
    text = _col(c)
    return F.when(text.rlike(QUOTE_DATE_REGEX), F.try_to_date(text, "yyyy.M.d"))


def decimal_number(c: str | Column) -> Column:
    """Plain decimal text to DOUBLE; NULL for anything else (no NaN, no exponent)."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_REGEX), text.try_cast("double"))


def integer_number(c: str | Column) -> Column:
    """Integer text to BIGINT; NULL for anything else or on overflow."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_REGEX), text.try_cast("bigint"))


def seconds_of_day(ts: str | Column) -> Column:
    """Seconds since midnight UTC of a timestamp, independent of the session zone."""
    return F.pmod(F.unix_seconds(_col(ts)), F.lit(86400))


def utc_hour(ts: str | Column) -> Column:
    """Hour of the day (0-23) in UTC."""
    return F.floor(seconds_of_day(ts) / 3600).cast("int")


def utc_minute(ts: str | Column) -> Column:
    """Minute of the hour (0-59) in UTC."""
    return F.floor(F.pmod(seconds_of_day(ts), F.lit(3600)) / 60).cast("int")


def truncate_to_minute(ts: str | Column) -> Column:
    """Timestamp truncated to its minute, computed on epoch seconds."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(60)))


def split_on_spaces(c: str | Column) -> Column:
    """Split text on every single space (U+0020) and nothing else.

    Leading, trailing and doubled spaces give empty tokens; an empty line gives
    one empty token.
    """
    return F.split(_col(c), " ", -1)
