"""Runnable jobs: each takes a session and the folder holding the input tables
(``<name>.parquet``) and returns the result DataFrame.

Constants ending in ``_SQL`` state what a job returns as DuckDB SQL over the
same tables registered as views; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
