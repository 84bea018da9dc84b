"""Toxic passages found as the best-scoring stretches of a text, and a probability per document.

Word stems score by their log-odds between toxic and clean documents under a
Dirichlet prior. Every maximal stretch of a text is found in linear time, judged
against the extreme scores that clean text reaches by chance, and summed up.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.shingles import runs, shingle_sets, utf8
from streamlens.session import checkpoint_root

#: A word's stem is its first characters: inflected forms share it.
STEM = 5
#: Prior count of every stem in either class, and least z-score of a scored stem.
PRIOR, LEAST_Z = 0.5, 3.1
#: Share of scored stems in a toxic passage; all other words lower a stretch's score by it.
DENSITY = 0.05
#: Labelled documents that a model learns from, about and at most.
LEARNT = 20_000
#: Scripts without spaces: each of their characters begins a stem, together with the next one.
UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)]


@functools.cache
def _kinds() -> np.ndarray:
    """Per character: 0 no letter, 1 letter or mark of a word, 2 the same in a script without spaces."""
    kinds = np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(0x323B0)], np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] *= 2
    return kinds


def stems(texts: pd.Series):
    """Per text, the stems of its words (letters only, in lower case) as numbers, in order."""
    data, at = utf8(pc.utf8_lower(pa.array(texts, pa.large_string(), from_pandas=True)))
    for first, last in runs(at):
        part = data[at[first]:at[last]]
        chars = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
        edges = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])[at[first:last + 1] - at[first]]
        kind = np.append(_kinds()[np.minimum(chars, 0x323AF)], np.uint8(0))
        opens = np.zeros(len(kind), bool)  # a text's first character
        opens[edges] = True
        begins = (kind > 0) & (opens | (kind == 2))
        begins[1:] |= (kind[1:] > 0) & (kind[:-1] != kind[1:])
        starts = np.flatnonzero(begins)
        keys, inside, dense = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool), kind[starts] == 2
        for k in range(STEM):
            place = np.minimum(starts + k, len(kind) - 1)
            if k:
                inside &= (kind[place] > 0) & np.where(dense & (k == 1), (kind[place] == 2) & ~opens[place], ~begins[place])
            keys = np.where(inside, keys * np.uint64(0x100000001B3) + chars[np.minimum(place, len(chars) - 1)] + np.uint64(1), keys) if len(starts) else keys
        where = np.searchsorted(starts, edges)
        yield from (keys[a:b] for a, b in zip(where[:-1], where[1:]))


def maximal_stretches(places: np.ndarray, scores: np.ndarray, cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches (first, last, score), each word between ``places`` costing ``cost``.

    A stretch is maximal if none that overlaps it scores more. Every open stretch knows
    the last one before it with a lower start, so time is linear.
    """
    done: list[tuple[int, int, float, float, int]] = []
    open_: list[tuple[int, int, float, float, int]] = []
    total, before = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist()):
        total -= cost * (place - before - 1)
        first, low = place, total
        total += score
        before, k = place, len(open_) - 1
        while True:
            while k >= 0 and open_[k][2] >= low:
                k = open_[k][4]
            if k < 0:  # nothing that follows can join what lies before
                done += open_
                open_.clear()
                break
            if open_[k][3] >= total:
                break
            first, _, low, _, lower = open_[k]
            del open_[k:]
            k = lower
        open_.append((first, place, low, total, k))
    return [(first, last, high - low) for first, last, low, high, _ in done + open_]


@dataclass
class ToxicityModel:
    """Scored stems (sorted), and what turns a stretch's score into a probability."""

    keys: np.ndarray
    scores: np.ndarray
    decay: float = 1.0
    chance: float = 1.0
    offset: float = -3.0
    slope: float = 1.0

    def stretches(self, texts: pd.Series) -> list[tuple[int, list[tuple[int, int, float]]]]:
        """Per text, its number of words and its maximal stretches."""
        maybe = np.zeros(2**20, bool)
        maybe[self._spot(self.keys)] = True
        out = []
        for own in stems(texts):
            places = np.flatnonzero(maybe[self._spot(own)])
            at = np.searchsorted(self.keys, own[places])
            hit = self.keys[np.minimum(at, len(self.keys) - 1)] == own[places] if len(self.keys) else np.zeros(0, bool)
            out.append((len(own), maximal_stretches(places[hit], self.scores[at[hit]], -math.log(1 - DENSITY))))
        return out

    @staticmethod
    def _spot(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)

    def surprise(self, words: int, score: float) -> float:
        """Minus the log of how many such stretches a clean text of ``words`` words has; 0 if one or more."""
        return max(0.0, self.decay * score - math.log(self.chance * max(words, 1)))

    def probability(self, surprise: float) -> float:
        return 1 / (1 + math.exp(-min(max(self.offset + self.slope * surprise, -30), 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = LEARNT) -> DataFrame:
    """text and toxic of about ``most`` documents with a label, or of all if there are fewer.

    They are chosen by a hash of their id among ``labels`` (doc_id, toxic), so that only
    that many ids are sent to the tasks that read ``docs``.
    """
    labels = labels.where("toxic is not null").select(F.col("doc_id").alias("_of"), "toxic")
    chosen = labels.where(F.pmod(F.xxhash64("_of"), F.lit(max(labels.count(), 1))) < most)
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_of")).select("text", "toxic")


def _learning_rows(labelled: DataFrame) -> DataFrame:
    """Labelled texts, copies of one text once, with ``fold`` 0 (a third) kept back for calibration."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [int(s[:1].view(np.int64)[0]) if len(s) else 0 for s in shingle_sets(batch.column("text"), 5)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(least, pa.int64())], ["toxic", "text", "copy"])

    rows = labelled.where("toxic is not null").select(F.col("toxic").cast("int"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.mapInArrow(name, "toxic int, text string, copy long").dropDuplicates(["copy", "toxic"])
    return rows.withColumn("fold", F.pmod(F.xxhash64("copy"), F.lit(3))).checkpoint()


def _stem_scores(rows: DataFrame) -> pd.DataFrame:
    """All stems that surely mark toxic documents, with log-odds and share in clean ones, by stem."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(s) for s in stems(batch.column("text").to_pandas())]
            toxic = np.repeat(np.array(batch.column("toxic").to_pylist(), bool), [len(s) for s in sets])
            keys, at = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_inverse=True)
            n = [np.bincount(at[m], minlength=len(keys)) for m in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *map(pa.array, n)], ["stem", "bad", "good"])

    counts = rows.select("text", "toxic").mapInArrow(count, "stem long, bad long, good long").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    counts = counts.checkpoint()
    all_ = counts.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).first()
    odds = lambda c: F.log((F.col(c) + PRIOR) / F.greatest(F.lit((all_[c] or 0) + PRIOR * all_.n) - F.col(c) - PRIOR, F.lit(PRIOR)))
    z = F.col("score") / F.sqrt(1 / (F.col("bad") + PRIOR) + 1 / (F.col("good") + PRIOR))
    share = (F.col("good") + PRIOR) / F.lit((all_.good or 0) + PRIOR * all_.n + 1)
    best = counts.withColumn("score", odds("bad") - odds("good")).where(z >= LEAST_Z).select("stem", "score", share.alias("share")).toPandas()
    return best.sort_values("stem", key=lambda s: pd.Series(s.to_numpy(np.int64).view(np.uint64), s.index))


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The rate at which chance scores thin out: where the mean of exp(rate x score) is 1 over clean words."""
    low, high = 1e-3, 5.0
    rest = max(1 - shares.sum(), 0.0)
    for _ in range(60):
        rate = (low + high) / 2
        over = (shares * np.exp(np.minimum(rate * scores, 700))).sum() + rest * (1 - DENSITY) ** rate > 1
        low, high = (low, rate) if over else (rate, high)
    return low


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve through counted points, a little drawn to (-3, 1)."""
    b, prior, pull = np.array([-3.0, 1.0]), np.array([-3.0, 1.0]), np.array([0.1, 1.0])
    f = np.stack([np.ones(len(x)), x], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(f @ b, -30, 30)))
        step = np.linalg.solve((f * (n * p * (1 - p))[:, None]).T @ f + np.diag(pull), f.T @ (n * (y - p)) - pull * (b - prior))
        b = b + np.clip(step, -1, 1)
    return float(b[0]), float(max(b[1], 0.01))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """A model from all rows of ``labelled`` (text, toxic 0 or 1); rows without a label are left out.

    Null texts count as empty. The probability is calibrated on a third that its stems haven't seen; the final stems come from all.
    Without any toxic row, every text gets the same low probability.
    """
    checkpoint_root(labelled.sparkSession)
    rows = _learning_rows(labelled)
    best = _stem_scores(rows.where("fold > 0"))
    model = ToxicityModel(best.stem.to_numpy(np.int64).view(np.uint64), best.score.to_numpy(float))
    model.decay = _decay(model.scores, best.share.to_numpy(float))

    @F.pandas_udf("words long, scores array<double>")
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(n, [s for *_, s in own]) for n, own in model.stretches(texts)], columns=["words", "scores"])

    kept = rows.where("fold = 0").select("toxic", measure("text").alias("m")).select("toxic", "m.*").checkpoint()
    top = F.greatest(F.coalesce(F.array_max("scores"), F.lit(0.0)), F.lit(0.0))
    clean = kept.where("toxic = 0").agg(F.count("*").alias("n"), F.sum(F.greatest("words", F.lit(1)) * F.exp(-model.decay * top)).alias("expected")).first()
    model.chance = clean.n / clean.expected if clean.n else 1.0
    surprise = F.aggregate("scores", F.lit(0.0), lambda acc, s: acc + F.greatest(F.lit(0.0), model.decay * s - F.log(model.chance * F.greatest("words", F.lit(1)))))
    points = kept.groupBy(F.least(F.round(surprise * 4) / 4, F.lit(100.0)).alias("x"), F.col("toxic").cast("double").alias("y")).count().toPandas()
    if len(points):
        model.offset, model.slope = _logistic(points.x.to_numpy(float), points.y.to_numpy(float), points["count"].to_numpy(float))
    final = _stem_scores(rows)
    model.keys, model.scores = final.stem.to_numpy(np.int64).view(np.uint64), final.score.to_numpy(float)
    return model


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (probability) and ``passages`` (first and last word, surprise) that chance doesn't explain.

    Null and empty texts have no passages, and the probability of a text without any.
    """
    @F.pandas_udf("score double, passages array<struct<first:int,last:int,surprise:double>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for words, own in model.stretches(texts):
            passages = [{"first": a, "last": b, "surprise": x} for a, b, s in own if (x := model.surprise(words, s)) > 0]
            out.append((model.probability(sum(p["surprise"] for p in passages)), passages))
        return pd.DataFrame(out, columns=["score", "passages"])

    return of(text)
