"""Groups of sorted Arrow rows inside tasks, and connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of rows sorted by the whole number ``key``, cut only between keys, with where its groups begin and end."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = pa.Table.from_batches([batch])
        held = new if held is None else pa.concat_tables([held, new])
        keys = held[key].to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if len(cuts):
            yield held.slice(0, cuts[-1]), np.concatenate([[0], cuts])
            held = held.slice(cuts[-1])
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])


def components(links: DataFrame) -> DataFrame:
    """``node`` and its ``root``, the least node reachable, for every node of ``links`` (a, b) but the roots.

    Neighbourhoods are turned into stars around their least node until nothing
    changes. A node with many links costs joins that Spark can split, and no task
    ever holds all of a component.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = small.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
