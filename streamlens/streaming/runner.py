"""Starting, bounding and finishing streaming queries.

Every query gets its own checkpoint location, so a stopped job resumes where it
left off: offsets, state and the file sink's log live there. Stateful queries
fix their number of state partitions at the first start; ``state_partitions``
sets it for that start only (the running query keeps its own copy of the
session settings). Each state partition is loaded and committed in every
micro-batch, however few rows it gets, so by default there are no more of them
than the cluster has cores. Jobs whose state holds few groups (windows, services)
take ``FEW_GROUPS`` partitions; :func:`state_partitions_for` suits finite inputs.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from streamlens.streaming.sinks import file_system

BatchFunction = Callable[[DataFrame, int], None]

FILE_SINKS = ("parquet", "json", "csv", "orc", "text")

# State kept in RocksDB on local disk with changelog checkpoints: state larger
# than executor memory stays usable, and each commit uploads only the changes.
# The provider is fixed in a query's checkpoint at its first start.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A stream join that keeps both sides of a partition in one state store: one commit per
# partition and micro-batch instead of four. A restarted query keeps the format it began with.
JOIN_STATE = {**ROCKSDB_STATE, "spark.sql.streaming.join.stateFormatVersion": "3"}

# State whose rows aren't counted. The count takes a lookup for every row that is written or removed, which
# costs much where most rows stay only briefly. A query's progress then reports no total of state rows.
UNCOUNTED_STATE = {**ROCKSDB_STATE, "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"}

# For checkpoints in a local or mounted folder. Every micro-batch writes many small files there.
# Spark's default way of writing starts a process for each to set its permissions, unless Hadoop's
# native library is loaded. Hadoop also keeps a checksum beside each local file, so Spark need
# not write another.
LOCAL_CHECKPOINT = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# State partitions of an aggregation into few groups. Each task first adds up its own
# rows, so only a few sums per task reach the state, however large the input is.
FEW_GROUPS = 2

# Input per state partition, where the whole input is known before the start.
BYTES_PER_STATE_PARTITION = 32 << 20

# A micro-batch often reads a single file. Pieces from 1 MB (4 MB by default) let all cores share it.
SHARED_FILES = {"spark.sql.files.openCostInBytes": str(1 << 20)}


def default_state_partitions(spark: SparkSession) -> int:
    """One state partition per core, or the session's shuffle partitions if those are fewer."""
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def state_partitions_for(spark: SparkSession, path: str) -> int:
    """State partitions for a finite run over the files in ``path``: more for larger inputs, up to one per core."""
    fs, p = file_system(spark, path)
    by_size = -(-fs.getContentSummary(p).getLength() // BYTES_PER_STATE_PARTITION)
    return min(default_state_partitions(spark), max(FEW_GROUPS, by_size))


def start_stream(df: DataFrame, *, checkpoint: str, sink: str | BatchFunction = "parquet",
                 path: str | None = None, output_mode: str = "append",
                 trigger: dict | None = None, query_name: str | None = None,
                 state_partitions: int | None = None,
                 options: dict[str, str] | None = None,
                 conf: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``df`` writing to a sink.

    ``sink`` is a file format (``parquet``, ``json``, ...), ``console``,
    ``noop``, or a function ``f(batch_df, batch_id)`` run for each
    micro-batch. ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"availableNow": True}`` or ``{"processingTime": "2 seconds"}``.
    ``conf`` holds session settings that apply to this query only; stateful
    queries include ``ROCKSDB_STATE``.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if trigger:
        writer = writer.trigger(**trigger)
    if callable(sink):
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format(sink)
        if sink in FILE_SINKS:
            if not path:
                raise ValueError(f"a {sink} sink needs a path")
            writer = writer.option("path", path)
    spark = df.sparkSession
    local = file_system(spark, checkpoint)[0].getUri().getScheme() == "file"
    settings = {**SHARED_FILES, **(LOCAL_CHECKPOINT if local else {}), **(conf or {})}
    if not state_partitions and ROCKSDB_STATE.keys() <= settings.keys():
        state_partitions = default_state_partitions(spark)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def await_completion(query: StreamingQuery, timeout_s: float) -> StreamingQuery:
    """Wait for a finite query (e.g. ``availableNow``) to end, at most ``timeout_s``.

    Raises the query's own error if it failed, and stops it and raises
    ``TimeoutError`` if it is still running at the limit.
    """
    finished = query.awaitTermination(timeout_s)
    if not finished:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish "
                           f"within {timeout_s} s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
    return query


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float,
                       poll_s: float = 0.2) -> int:
    """Stop a running query once it has committed ``batches`` micro-batches.

    Returns the number of the last batch seen committed.
    """
    deadline = time.monotonic() + timeout_s
    last = -1
    while time.monotonic() < deadline:
        progress = query.lastProgress
        if progress is not None:
            last = int(progress["batchId"])
            if last + 1 >= batches:
                break
        if not query.isActive:
            break
        time.sleep(poll_s)
    query.stop()
    return last
