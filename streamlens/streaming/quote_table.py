"""A table with one current quote per ticker and day, kept up while quote files arrive.

The table lies in one folder per month and version, ``month=yyyy-MM/batch_id=k``.
A micro-batch rewrites only the months that it holds quotes for, from their version
before it, and Spark moves each finished folder into place. So readers always find
every month whole, and a retried micro-batch writes the same folders again. Keep one
table per checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from streamlens import schemas
from streamlens.operators import quotes as q
from streamlens.streaming.runner import start_stream
from streamlens.streaming.sinks import file_system

STORED = T.StructType([*schemas.QUOTE.fields, T.StructField("batch_no", T.IntegerType()), T.StructField("raw", T.StringType())])


def _newest(spark: SparkSession, root: str, before: int | None = None) -> dict[str, str]:
    """Each month's newest folder, of micro-batches before ``before`` if given."""
    fs, folders = file_system(spark, f"{root}/month=*/batch_id=*")
    newest: dict[str, tuple[int, str]] = {}
    for path in (found.getPath() for found in fs.globStatus(folders) or []):
        month, version = (p.getName().partition("=")[2] for p in (path.getParent(), path))
        if before is None or int(version) < before:
            newest[month] = max(newest.get(month, (-1, "")), (int(version), path.toString()))
    return {month: path for month, (_, path) in newest.items()}


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(STORED).parquet(*folders) if folders else spark.createDataFrame([], STORED)


def current_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The table as the last finished micro-batch left it; no rows before the first quote."""
    return _read(spark, list(_newest(spark, root.rstrip("/")).values())).drop("raw")


class QuoteTable:
    """A ``foreachBatch`` function that replaces quotes delivered again and adds new ones.

    Of several quotes for a ticker and day the latest delivery holds, then the greatest
    text. Each month keeps its last two versions, since a retry starts from the one
    before; older ones are deleted if this run wrote them.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._written: dict[str, list[int]] = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, month = batch.sparkSession, F.date_format("date", "yyyy-MM")
        new = q.parse_quotes(batch).where(~F.col("malformed")).drop("malformed").persist()
        try:
            months = [row[0] for row in new.select(month).distinct().collect()]
            if not months:
                return
            before = _newest(spark, self.root, batch_id)
            held = _read(spark, [before[m] for m in months if m in before])
            (q.latest_quotes(held.unionByName(new)).withColumn("month", month).withColumn("batch_id", F.lit(batch_id))
             .repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("month", "batch_id").parquet(self.root))
        finally:
            new.unpersist()
        for m in months:
            versions = [*self._written.get(m, []), batch_id]
            for old in versions[:-2]:
                fs, folder = file_system(spark, f"{self.root}/month={m}/batch_id={old}")
                fs.delete(folder, True)
            self._written[m] = versions[-2:]


def quote_table_stream(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table under ``root`` current with arriving quote lines (value, batch_no)."""
    return start_stream(lines, checkpoint=checkpoint, sink=QuoteTable(root), trigger=trigger)
