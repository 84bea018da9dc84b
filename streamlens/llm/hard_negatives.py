"""Hard negatives: rows of another label that score just below an anchor's positives.

Each positive admits the negatives within a share of its own score. The upper
limits of an anchor's positives cut the scores into disjoint slots. Every task keeps
the best few rows of each slot, and a positive's negatives are the first that fit
in its own slot and those below it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.groups import whole_groups
from streamlens.session import checkpoint_root

#: Rows, and anchors, that one task compares; scores of STRIP anchors are held at once.
PART, STRIP = 16_384, 128


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


def _whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``rows`` (vec_id, label, asks, embedding) that take part, with ``v``, the components in whole steps of 1 / ``scale``."""
    sound = rows.where("vec_id is not null and label is not null and size(embedding) > 0")
    sound = sound.where(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.floor(scale * batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([v.tobytes() for v in flat], pa.binary())], ["vec_id", "label", "asks", "v"])

    sound = sound.where(F.size("embedding") == (usual.n if usual else 0))
    return sound.select("vec_id", "label", "asks", "embedding").mapInArrow(scaled, "vec_id long, label long, asks boolean, v binary")


def _best(scores: np.ndarray, fits: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``many`` highest fitting scores of each row; of equal ones, the first."""
    left, x, y = np.where(fits, scores, -np.inf), [], []
    for _ in range(min(many, scores.shape[1])):
        best = left.argmax(axis=1)
        found = np.flatnonzero(left[np.arange(len(left)), best] > -np.inf)
        if not len(found):
            break
        x.append(found)
        y.append(best[found])
        left[found, best[found]] = -np.inf
    return (np.concatenate(x), np.concatenate(y)) if x else (np.zeros(0, int), np.zeros(0, int))


def _compared(anchors: DataFrame, rows: DataFrame, pick: Callable, part: int) -> DataFrame:
    """What ``pick`` chooses among the scores of all ``anchors`` with all ``rows``: anchor_id, slot, vec_id, score.

    A task compares one block of anchors with one part of the rows. ``pick`` takes the
    scores, which rows have the anchor's label, which are the anchor itself, and the
    anchors' ``limits``; it yields (slot, anchors, rows).
    """
    blocks, parts = (max(-(-t.count() // part), 1) for t in (anchors, rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    columns = ["vec_id", "label", "v", "limits"]
    asking = anchors.select(*columns, own(blocks).alias("block"), every(parts).alias("part"), F.lit(0).alias("kind"))
    asked = rows.withColumn("limits", F.array().cast("array<long>")).select(*columns, every(blocks).alias("block"), own(parts).alias("part"), F.lit(1).alias("kind"))
    dealt = asking.unionByName(asked).select((F.col("block") * parts + F.col("part")).cast("long").alias("pair"), "kind", *columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "pair"):
            v, ids, labels, kind = _matrix(table["v"]), table["vec_id"].to_numpy(), table["label"].to_numpy(), table["kind"].to_numpy()
            for a, b in zip(bounds[:-1], bounds[1:]):
                cut = a + int((kind[a:b] == 0).sum())
                if not a < cut < b:
                    continue
                limits = np.array(table["limits"].slice(a, cut - a).to_pylist(), float).reshape(cut - a, -1)
                for at in range(a, cut, STRIP):
                    end = min(at + STRIP, cut)
                    scores = v[at:end] @ v[cut:b].T
                    same, itself = (c[at:end, None] == c[cut:b] for c in (labels, ids))
                    for slot, x, y in pick(scores, same, itself, limits[at - a:end - a]):
                        yield pa.RecordBatch.from_arrays([pa.array(ids[at:end][x]), pa.array(np.full(len(x), slot)), pa.array(ids[cut:b][y]), pa.array(scores[x, y].astype(np.int64))],
                                                         ["anchor_id", "slot", "vec_id", "score"])

    return dealt.repartition("pair").sortWithinPartitions("pair", "kind", "vec_id").mapInArrow(compare, "anchor_id long, slot long, vec_id long, score long")


def _first(rows: DataFrame, keys: list[str], many: int) -> DataFrame:
    """The ``many`` best ``rows`` of each group with their ``rank``; tasks drop the others before the shuffle."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= many)


def hard_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256, part: int = PART) -> DataFrame:
    """For each anchor and positive, the best ``negatives`` of all rows with another label.

    ``rows`` have vec_id, label and embedding; ``anchor`` is a condition on them. A
    score is the inner product of embeddings in whole steps of 1 / ``scale``. An
    anchor's positives are its best ``positives`` other rows of its label. A negative's
    score is ``least`` to ``most`` percent of the positive's. Of equal scores, the
    smaller vec_id comes first.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score. Rows with a null id, label or vector, a null or non-finite
    component, or another length than most, take no part. Rows that share an anchor's
    id are never its positives; other repeated rows count each. Scores must stay below 2 ** 45.
    """
    checkpoint_root(rows.sparkSession)
    vectors = _whole_vectors(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), anchor.alias("asks"), "embedding"), scale).checkpoint()
    anchors = vectors.where("asks").groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("first")).select("vec_id", "first.*").checkpoint()

    def own(scores, same, itself, limits):
        yield 0, *_best(scores, same & ~itself, positives)

    found = _first(_compared(anchors.withColumn("limits", F.array().cast("array<long>")), vectors, own, part), ["anchor_id"], positives)
    found = found.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("place")).checkpoint()
    # Positives come by falling score, so their upper limits fall too; the last entry is the lowest score that any admits.
    highest = F.floor(F.col("positive_score") * most / 100)
    limits = found.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", highest.alias("to")))).alias("to"), F.min(F.ceil(F.col("positive_score") * least / 100)).alias("low"))
    fill = F.array_repeat(F.col("low") - 1, F.lit(positives + 1) - F.size("to"))
    limits = limits.select(F.col("anchor_id").alias("vec_id"), F.concat("to.to", fill).alias("limits"))

    def other(scores, same, itself, limits):
        for slot in range(positives):
            fits = ~same & (scores <= limits[:, slot, None]) & (scores > limits[:, slot + 1, None])
            yield slot, *_best(scores, fits, negatives)

    slots = _first(_compared(anchors.join(limits, "vec_id"), vectors, other, part), ["anchor_id", "slot"], negatives)
    held = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), F.col("vec_id").alias("id"), "slot"))).alias("held"))
    fits = F.filter("held", lambda n: (n["slot"] >= F.col("place")) & (-n["down"] * 100 >= F.col("positive_score") * least))
    out = found.join(held, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(fits, 1, negatives)).alias("at", "n"))
    return out.select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"), "positive_score", (-F.col("n.down")).alias("negative_score"))
