"""Declared schemas of the inputs, each written once.

File readers make every field nullable, so required fields are checked
explicitly by the readers in :mod:`streamlens.sources` instead of here.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Structured access log, as read from headerless CSV files.
ACCESS_LOG_FIELDS = ("ip", "timestamp", "method", "endpoint", "status_code", "latency")
ACCESS_LOG = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("latency", T.IntegerType()),
])

# One JSON traffic record; time stays text so that bad times can be judged.
TRAFFIC_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("time", T.StringType()),
])

# Typed daily stock quote.
QUOTE_FIELDS = ("ticker", "date", "open", "high", "low", "close", "adj_close", "volume")

# Exported user_id,visits pairs.
VISIT_PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("visits", T.IntegerType()),
])

# A line stream or text file.
TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])

# Catalogue and author records, arriving as JSON Lines.
BOOK = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.LongType()),
])
AUTHOR = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("book_id", T.LongType()),
])

# Partition column written by arrival-file folders (``batch_no=k``).
BATCH_NO = T.StructField("batch_no", T.IntegerType())


def with_batch_no(schema: T.StructType) -> T.StructType:
    """Schema extended by the ``batch_no`` folder column of arrival files."""
    return T.StructType(list(schema.fields) + [BATCH_NO])


# Typed quotes as archived to JSON.
QUOTE = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
