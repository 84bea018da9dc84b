"""Catalog tables: bucketed Parquet writes, reads by name and cached reads."""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def write_bucketed_table(df: DataFrame, table: str, key: str, buckets: int = 8,
                         location: str | None = None) -> None:
    """Overwrite ``table`` as Parquet in ``buckets`` hash buckets on ``key``, sorted by it.

    Rows are first hash-partitioned into exactly ``buckets`` partitions with the
    same hash the bucket spec uses, so every write task writes one bucket file
    instead of one small file per bucket. Choose ``buckets`` so that a bucket
    holds about a gigabyte. ``location`` stores the table's files at that path
    (an external table) instead of the warehouse.
    """
    writer = (df.repartition(buckets, key)
              .write.format("parquet").bucketBy(buckets, key).sortBy(key).mode("overwrite"))
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def save_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Overwrite ``table`` as a plain Parquet catalog table (optionally at ``location``)."""
    writer = df.write.format("parquet").mode("overwrite")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table by name (names are case-insensitive)."""
    return spark.table(table)


def quote_name(table: str) -> str:
    """A possibly qualified table name as a back-quoted SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in table.split("."))


def cache_table(spark: SparkSession, table: str) -> None:
    """Cache a table eagerly, so its first reader already finds it in memory."""
    spark.sql(f"CACHE TABLE {quote_name(table)}")


def uncache_table(spark: SparkSession, table: str) -> None:
    """Release a cached table."""
    spark.sql(f"UNCACHE TABLE IF EXISTS {quote_name(table)}")


@contextlib.contextmanager
def cached(spark: SparkSession, *tables: str) -> Iterator[None]:
    """Keep ``tables`` cached inside the block and release them afterwards."""
    done: list[str] = []
    try:
        for t in tables:
            cache_table(spark, t)
            done.append(t)
        yield
    finally:
        for t in done:
            uncache_table(spark, t)


def read_through_cache(spark: SparkSession, table: str) -> DataFrame:
    """Cache ``table`` eagerly, read it from the cache, then release the cache.

    The rows read are checkpointed to the shared checkpoint folder before the
    cache is released, so the returned DataFrame does not depend on it.
    """
    from streamlens.session import checkpoint_root

    checkpoint_root(spark)
    with cached(spark, table):
        return spark.table(table).checkpoint(eager=True)
