"""Streaming sources: line streams and folders of arriving files.

Arrival folders may hold ``batch_no=k`` sub-folders, one per dropped file;
Spark's partition discovery then adds ``batch_no`` as a column. Files already
present when a query starts are read like new ones, each exactly once (the
source's log in the checkpoint remembers what was read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streamlens import schemas


def _reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def line_stream(spark: SparkSession, transport: str = "text", **options: str) -> DataFrame:
    """Unbounded lines as ``value: string``; the transport is an option.

    ``text`` reads files dropped into ``options['path']``; ``socket`` connects to
    ``options['host']``/``options['port']`` (a single connection that cannot
    replay, so only for demos). Any other Spark line source name also works.
    """
    opts = dict(options)
    if transport == "text":
        path = opts.pop("path")
        reader = spark.readStream.format("text")
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load(path)
    reader = spark.readStream.format(transport)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load()


def text_dir_stream(spark: SparkSession, path: str, with_batch_no: bool = True,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they appear in a folder (present ones included)."""
    schema = schemas.with_batch_no(schemas.TEXT_LINE) if with_batch_no else schemas.TEXT_LINE
    return _reader(spark, schema, max_files_per_trigger).text(path)


def access_log_csv_stream(spark: SparkSession, path: str, with_batch_no: bool = True,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed log rows from headerless CSV files in a folder, schema declared."""
    schema = schemas.with_batch_no(schemas.ACCESS_LOG) if with_batch_no else schemas.ACCESS_LOG
    return (_reader(spark, schema, max_files_per_trigger)
            .option("header", "false").csv(path))


def json_dir_stream(spark: SparkSession, path: str, schema: T.StructType,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed rows from JSON Lines files in a folder, schema declared."""
    return _reader(spark, schema, max_files_per_trigger).json(path)


def parquet_dir_stream(spark: SparkSession, path: str, schema: T.StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows from Parquet files dropped into a folder, schema declared."""
    return _reader(spark, schema, max_files_per_trigger).parquet(path)
