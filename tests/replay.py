"""Writes small made-up tables as arrival folders for stream tests."""

from __future__ import annotations

import glob
import os
import time


def arrivals(spark, rows, schema: str, root: str, fmt: str = "json") -> str:
    """Write rows (with a ``batch_no`` column) as one file per batch_no, oldest first."""
    df = spark.createDataFrame(rows, schema)
    df.repartition("batch_no").write.partitionBy("batch_no").format(fmt).save(root)
    base = time.time() - 600
    for d in glob.glob(os.path.join(root, "batch_no=*")):
        k = int(d.rsplit("=", 1)[1])
        for f in glob.glob(os.path.join(d, "part-*")):
            os.utime(f, (base + k, base + k))
    return root


AVAILABLE_NOW = {"availableNow": True}
