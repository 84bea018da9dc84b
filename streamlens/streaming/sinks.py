"""Micro-batch writers for ``foreachBatch`` and readers of what they wrote.

Each writer names its output after the micro-batch id and overwrites it, so a
batch that is replayed after a failure rewrites its own folder instead of
adding rows twice. Keep one output root per checkpoint: batch ids restart with
a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_ID = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{root.rstrip('/')}/{BATCH_ID}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                skip_empty: bool = False) -> bool:
    """Overwrite the folder of ``batch_id`` with ``df``; False if skipped as empty."""
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))
    return True


def per_batch_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                     fmt: str = "parquet",
                     skip_empty: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing ``transform(batch)`` to its batch folder.

    The transform sees only the rows of that micro-batch, so aggregates in it
    are per batch and never carry over.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        write_batch(out, root, batch_id, fmt, skip_empty)

    return write


def snapshot_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                    fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function for complete mode, which keeps the newest result.

    Each trigger's full result (optionally transformed) is written to its batch
    folder; then the folder that this writer wrote before is deleted. A transform
    may read the result more than once (a sort samples it first, a ranking joins it
    with itself), so it gets a stored copy: else Spark would load, update and commit
    the stream's state anew for each read.
    """
    write_result = per_batch_writer(root, transform, fmt)
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if transform:
            batch.persist()
        try:
            write_result(batch, batch_id)
        finally:
            if transform:
                batch.unpersist()
        for old in written:
            if old != batch_id:
                fs, folder = file_system(batch.sparkSession, batch_folder(root, old))
                fs.delete(folder, True)
        written[:] = [batch_id]

    return write


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path`` (local, HDFS, object store), and the path for it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = file_system(spark, path)
    return fs.exists(p)


def read_batches(spark: SparkSession, root: str, fmt: str = "parquet",
                 schema=None) -> DataFrame:
    """Everything written under ``root``, with ``batch_id`` from the folder names."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(root)


def latest_snapshot(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The last complete result under ``root``: the highest batch folder that was written to its end."""
    fs, finished = file_system(spark, f"{root.rstrip('/')}/{BATCH_ID}=*/_SUCCESS")
    ids = [int(f.getPath().getParent().getName().partition("=")[2]) for f in fs.globStatus(finished)]
    return spark.read.format(fmt).load(batch_folder(root, max(ids)))


def last_updates(spark: SparkSession, root: str, keys: list[str],
                 fmt: str = "parquet") -> DataFrame:
    """For update-mode output: each key's row from the latest batch that emitted it.

    NULL keys count as values of their own.
    """
    df = read_batches(spark, root, fmt)
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(BATCH_ID).desc())
    return (df.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank", BATCH_ID))
