"""Joins by time: what came last before a row, and the span that a row falls into.

Such questions need rows in order, and a busy key may hold a large part of all of
them. Each key's time is therefore cut into blocks that are ordered in parallel;
only one row per block is carried on to the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds of a key's rows that one window orders.
BLOCK_S = 3600


def _carried(ends: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and block, the last non-null ``_end`` of all earlier blocks, as ``_carried``."""
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return ends.select(*keys, "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))


def latest_before(rows: DataFrame, facts: DataFrame, keys: list[str], time: str = "time",
                  block_s: int = BLOCK_S) -> DataFrame:
    """``rows`` with ``latest``: the latest of ``facts`` with equal ``keys`` strictly before them.

    Both have the timestamp ``time``; facts have one row per key and time. ``latest``
    is a struct of the fact's time and other columns, null where no fact came before.
    NULL keys never match.
    """
    fact = F.struct(time, *[c for c in facts.columns if c not in (time, *keys)])
    known = facts.dropna(subset=keys).select(*keys, time, fact.alias("_fact"))
    asking = rows.select(*keys, time, F.struct(*rows.columns).alias("_row"))
    at = F.unix_micros(time)
    both = (asking.unionByName(known, allowMissingColumns=True)
            .withColumns({"_at": at, "_block": F.floor(at / F.lit(block_s * 1_000_000))}))
    own = (Window.partitionBy(*keys, "_block").orderBy("_at")
           .rangeBetween(Window.unboundedPreceding, -1))
    inside = both.withColumn("_inside", F.last("_fact", ignorenulls=True).over(own)).where(F.col("_row").isNotNull())
    ends = both.groupBy(*keys, "_block").agg(F.max("_fact").alias("_end"))
    return (inside.join(_carried(ends, keys), [*keys, "_block"], "left")
            .select("_row.*", F.coalesce("_inside", "_carried").alias("latest")))


def merge_spans(spans: DataFrame, keys: list[str], block: int) -> DataFrame:
    """Spans (``start``, ``end``, ``n``) of equal ``keys`` that overlap or touch, made one; ``n`` adds up.

    Spans that start in one ``block`` are merged first, so that a key's last merge only sees
    what is left of each block.
    """
    for group in ([*keys, "_block"], keys):
        order = Window.partitionBy(*group).orderBy("start", "end")
        reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.when(F.col("start") <= reached, 0).otherwise(1)
        spans = (spans.withColumn("_block", F.floor(F.col("start") / block)).withColumn("_opens", opens)
                 .withColumn("_span", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy(*group, "_span")
                 .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("n").alias("n")))
    return spans.select(*keys, "start", "end", "n")


def join_spans(rows: DataFrame, spans: DataFrame, keys: list[str], at: str, block: int) -> DataFrame:
    """``rows`` with each of ``spans`` of equal ``keys`` that holds their ``at`` (from start, before end).

    Spans are cut at multiples of ``block``, so a row meets only the spans of its own block
    in an equality join, which Spark can distribute.
    """
    cut = spans.withColumn("_block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
    return (rows.withColumn("_block", F.floor(F.col(at) / block)).join(cut, [*keys, "_block"])
            .where((F.col(at) >= F.col("start")) & (F.col(at) < F.col("end"))).drop("_block"))
