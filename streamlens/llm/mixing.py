"""Sampling documents so that their tokens follow target shares by source, language and topic.

The token counts of all combinations are raked: scaled to each target in turn
until every marginal fits. A document is then kept with its combination's probability,
which a token budget sets.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.shingles import shingle_sets
from streamlens.session import checkpoint_root

#: Size of a text's vocabulary profile, number of topics, and steps of k-means at most.
PROFILE, TOPICS, STEPS = 128, 6, 20


def _profiles(texts: pd.Series) -> np.ndarray:
    """Each text's distinct words, counted in PROFILE groups, as a unit vector."""
    sets = shingle_sets(pa.array(texts, pa.large_string(), from_pandas=True), 1)
    counts = np.array([np.bincount((s % np.uint64(PROFILE)).astype(np.int64), minlength=PROFILE) for s in sets], float).reshape(-1, PROFILE)
    return counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)


def _means(profiles: DataFrame, label: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> dict[str, np.ndarray]:
    """Mean vector per label; ``label`` turns languages and profiles into labels and the vectors to average."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            if batch.num_rows:
                labels, x = label(np.array(batch.column("lang").to_pylist()), _unpacked(batch.column("x")))
                for k in np.unique(labels):
                    own = x[labels == k]
                    sums[str(k)] = sums.get(str(k), 0) + np.append(own.sum(axis=0), len(own))
        for k, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([k] * len(total)), pa.array(np.arange(len(total))), pa.array(total)], ["label", "at", "total"])

    rows = profiles.mapInArrow(add, "label string, at long, total double").groupBy("label", "at").agg(F.sum("total").alias("total"))
    totals = {}
    for r in rows.collect():
        totals.setdefault(r.label, np.zeros(PROFILE + 1))[r["at"]] = r.total
    return {k: t[:-1] / t[-1] for k, t in totals.items()}


def _unpacked(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), np.float16).reshape(-1, PROFILE).astype(float)


def fit_topics(docs: DataFrame) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Mean profile per language, and topic centres around it, by k-means over all documents."""
    checkpoint_root(docs.sparkSession)

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _profiles(batch.column("text").to_pandas()).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("draw"), pa.array([row.tobytes() for row in x], pa.binary())], ["lang", "draw", "x"])

    rows = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.xxhash64("doc_id", "text").alias("draw"), "text")
    rows = rows.mapInArrow(profile, "lang string, draw long, x binary").checkpoint()
    means = _means(rows, lambda langs, x: (langs, x))
    if not means:
        return {}, np.zeros((1, PROFILE))
    around = lambda langs, x: x - np.array([means[k] for k in langs])
    first = rows.orderBy("draw", "lang", "x").limit(TOPICS).collect()
    centres = around([r.lang for r in first], _unpacked(pa.array([bytes(r.x) for r in first])))
    for _ in range(STEPS):
        def nearest(langs: np.ndarray, x: np.ndarray, centres: np.ndarray = centres) -> tuple[np.ndarray, np.ndarray]:
            x = around(langs, x)
            return (x @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1), x
        found = _means(rows, nearest)
        before, centres = centres, np.array([found.get(str(k), c) for k, c in enumerate(centres)])
        if np.allclose(before, centres, atol=1e-6):
            break
    return means, centres


def topic(model: tuple[dict[str, np.ndarray], np.ndarray]) -> Column:
    """The topic number of a document by its text, set against others of its language."""
    means, centres = model

    @F.pandas_udf("int")
    def nearest(texts: pd.Series, langs: pd.Series) -> pd.Series:
        none = np.zeros(PROFILE)
        x = _profiles(texts) - np.array([means.get(k, none) for k in langs.fillna("")]).reshape(-1, PROFILE)
        return pd.Series((x @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1))

    return nearest("text", "lang")


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], tolerance: float = 0.01, most_rounds: int = 40) -> DataFrame:
    """``cells`` (a row per combination, with its ``tokens``) with a ``weight`` that fits all targets.

    A target is a dimension's share per value (values left out keep their own
    share), or an exponent below 1 that evens out the shares the dimension has.
    Rounds end when no marginal moves by more than ``tolerance``; targets that
    contradict each other never settle and end after ``most_rounds``.
    """
    checkpoint_root(cells.sparkSession)
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for d, target in targets.items():
        own = F.sum("tokens").over(Window.partitionBy(d)).cast("double")
        if isinstance(target, Mapping):
            wanted = F.create_map(*(F.lit(x) for pair in target.items() for x in pair))
            cells = cells.withColumn(f"_{d}", F.coalesce(F.try_element_at(wanted, F.col(d).cast("string")) * total, own))
        else:
            cells = cells.withColumn(f"_{d}", F.pow(own / total, F.lit(target)))
    for _ in range(0, most_rounds, 2):
        for _ in range(2):
            cells = cells.withColumn("_before", F.col("weight"))
            for d in targets:
                cells = cells.withColumn("weight", F.try_divide(F.col("weight") * F.col(f"_{d}"), F.sum("weight").over(Window.partitionBy(d))))
        cells = cells.checkpoint()
        moved = cells.agg(F.max(F.try_divide("weight", "_before")) / F.min(F.try_divide("weight", "_before"))).first()[0]
        if moved is None or moved < 1 + tolerance:
            break
    return cells.drop("_before", *(f"_{d}" for d in targets))


def keep_probabilities(cells: DataFrame, share: float) -> DataFrame:
    """Raked ``cells`` with ``keep_probability``, so that ``share`` of all tokens is kept, and ``short``.

    Combinations too scarce for their part of the budget are kept whole and the
    others fill it up. ``short`` is how many tokens a combination lacks of its part.
    """
    cells = cells.withColumn("ratio", F.coalesce(F.try_divide("weight", "tokens"), F.lit(0.0)))
    budget = share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    scale, whole = 0.0, -1
    while True:
        scarce = F.col("ratio") * scale >= 1
        count, held, rest = cells.agg(F.count_if(scarce), F.sum(F.when(scarce, F.col("tokens"))), F.sum(F.when(~scarce, F.col("weight")))).first()
        if count == whole or not rest:
            break
        scale, whole = (budget - (held or 0)) / rest, count
    wanted = F.col("ratio") * scale
    return cells.withColumn("keep_probability", F.least(F.lit(1.0), wanted)).withColumn("short", F.greatest(F.lit(0.0), wanted - 1) * F.col("tokens"))


def mix(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]], seed: int = 0, share: float = 0.5) -> DataFrame:
    """A sample of ``docs`` whose tokens follow ``targets`` by ``source``, ``lang`` and ``topic``.

    Adds ``keep_probability``. The sample has about ``share`` of all tokens. Combinations
    that are too scarce for their target are kept whole, and the log says how many
    tokens they lack. The draw depends on the seed, the id and the text alone. Nulls
    are a value of their own; empty texts count one token. Other columns stay, but for an
    earlier ``keep_probability``.
    """
    checkpoint_root(docs.sparkSession)
    dims = ["source", "lang", "topic"]
    tokens = F.ceil((F.coalesce(F.length("text"), F.lit(0)) + 1) / 4)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(2**40)) / 2**40
    row = F.struct(*[c for c in docs.columns if c != "keep_probability"])
    rows = docs.select(row.alias("row"), "source", "lang", topic(fit_topics(docs)).alias("topic"), tokens.alias("tokens"), draw.alias("draw"))
    cells = rows.groupBy(*dims).agg(F.sum("tokens").alias("tokens"))
    cells = keep_probabilities(rake(cells.checkpoint(), targets), share)
    short, scarce = cells.agg(F.sum("short"), F.count_if(F.col("short") > 0)).first()
    logging.getLogger(__name__).info("%d scarce combinations lack %d tokens of their targets", scarce, short or 0)
    odds = cells.select(*(F.col(d).alias(f"_{d}") for d in dims), "keep_probability")
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in dims]
    return rows.join(odds, same[0] & same[1] & same[2]).where(F.col("draw") < F.col("keep_probability")).select("row.*", "keep_probability")
