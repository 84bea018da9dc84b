"""The language of a text, read byte by byte by a small recurrent network.

A gated recurrent unit reads every word forwards and another reads it backwards.
Together they give each letter's byte a probability per language; a document's
probabilities pool those of all its bytes. Both are trained here by backpropagation
through time on words of labelled documents. Equal words are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.shingles import mix, runs, utf8
from streamlens.llm.word_spans import LETTERS, word_spans
from streamlens.session import checkpoint_root

#: Size of each direction's state; bytes of a word that are read at once, whole characters of two, three or four bytes.
HIDDEN, PIECE = 16, 24
#: Labelled documents and their words that a model learns from at most, and training steps.
DOCUMENTS, WORDS, STEPS = 20_000, 40_000, 2_500
#: How far one word's evidence counts when those of a document are summed.
TRUST = 0.5


def _lower(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return utf8(pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string())))


def _hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of at most PIECE bytes."""
    out = lengths.astype(np.uint64)
    for k in range(int(lengths.max(initial=0))):
        own = lengths > k
        out[own] = mix(out[own] * np.uint64(31) + data[starts[own] + k] + np.uint64(k << 8))
    return out


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class Reader:
    """One direction: ``table`` has what each byte adds to the gates, ``inner`` what the state adds."""

    def __init__(self, table: np.ndarray, inner: np.ndarray):
        self.table, self.inner, self.size = table, inner, inner.shape[0]

    def read(self, words: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each byte of equally long ``words``; with ``trace``, what learning needs is added to it."""
        n, state, out = self.size, np.zeros((len(words), self.size), np.float32), []
        for t in range(words.shape[1]):
            byte, own = self.table[words[:, t]], state @ self.inner
            gates = 1 / (1 + np.exp(-(byte[:, :2 * n] + own[:, :2 * n])))
            keep, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(byte[:, 2 * n:] + reset * own[:, 2 * n:])
            if trace is not None:
                trace.append((state, keep, reset, new, own[:, 2 * n:]))
            state = new + keep * (state - new)
            out.append(state)
        return np.stack(out, axis=1)

    def learn(self, words: np.ndarray, trace: list, above: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``table`` and ``inner``, going back through time from those of all states."""
        table, inner, down = np.zeros_like(self.table), np.zeros_like(self.inner), 0
        for t in reversed(range(words.shape[1])):
            state, keep, reset, new, own = trace[t]
            down = down + above[:, t]
            d_new = down * (1 - keep) * (1 - new ** 2)
            d_keep, d_reset = down * (state - new) * keep * (1 - keep), d_new * own * reset * (1 - reset)
            d_byte = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            table += np.eye(256, dtype=np.float32)[words[:, t]].T @ d_byte
            inner += state.T @ d_own
            down = down * keep + d_own @ self.inner.T
        return table, inner


@dataclass
class LanguageModel:
    """Both readers' weights, what turns their states into languages, and the languages' shares."""

    languages: list[str]
    shares: np.ndarray
    weights: list[np.ndarray]

    def label(self, words: np.ndarray) -> np.ndarray:
        """Probabilities of each language at every byte of equally long ``words``."""
        forth, back = Reader(*self.weights[:2]), Reader(*self.weights[2:4])
        states = np.concatenate([forth.read(words), back.read(words[:, ::-1])[:, ::-1]], axis=2)
        return _softmax(states @ self.weights[4] + self.weights[5])

    def evidence(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Per word, the mean log-probability of each language over its bytes."""
        _, first, which = np.unique(_hashes(data, starts, lengths), return_index=True, return_inverse=True)
        out = np.zeros((len(first), len(self.languages)), np.float32)
        for length in np.unique(lengths[first]):
            own = np.flatnonzero(lengths[first] == length)
            for at in range(0, len(own), 8192):
                some = own[at:at + 8192]
                words = data[starts[first[some], None] + np.arange(length)]
                out[some] = np.log(self.label(words) + 1e-6).mean(axis=1)
        return out[which]

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of each language per text; without words, the languages' shares."""
        data, at = _lower(texts)
        total = [np.zeros((0, len(self.languages)))]
        for first, last in runs(at):
            part = data[at[first]:at[last]]
            starts, lengths, where = word_spans(part, at[first:last + 1] - at[first], LETTERS, PIECE)
            sums = np.zeros((last - first, len(self.languages)))
            some = np.flatnonzero(np.diff(where))
            if len(some):
                sums[some] = np.add.reduceat(self.evidence(part, starts, lengths).astype(float), where[some], axis=0)
            total.append(sums)
        return _softmax(np.log(self.shares) + TRUST * np.concatenate(total))


def train(words: list[bytes], languages: np.ndarray, weights: np.ndarray, shares: dict[str, float], steps: int = STEPS, seed: int = 1) -> LanguageModel:
    """A model from ``words`` of at most PIECE bytes with the number of their language and how much each counts."""
    draw, n, k = np.random.default_rng(seed), HIDDEN, len(shares)
    start = lambda *shape: (draw.standard_normal(shape) / np.sqrt(n)).astype(np.float32)
    model = LanguageModel(list(shares), np.array(list(shares.values())), [start(256, 3 * n), start(n, 3 * n), start(256, 3 * n), start(n, 3 * n), start(2 * n, k), np.zeros(k, np.float32)])
    moved, spread = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    lengths = np.array([len(w) for w in words])
    groups = [np.flatnonzero(lengths == size) for size in np.unique(lengths)]
    bytes_ = [np.frombuffer(b"".join(words[i] for i in g), np.uint8).reshape(len(g), -1) for g in groups]
    odds = [weights[g] / weights[g].sum() for g in groups]
    of_group = np.array([weights[g].sum() for g in groups])
    for step in range(1, steps + 1 if len(words) and k > 1 else 1):
        g = draw.choice(len(groups), p=of_group / of_group.sum())
        some = draw.choice(len(groups[g]), 256, p=odds[g])
        x, y = bytes_[g][some], languages[groups[g][some]]
        forth, back, traces = Reader(*model.weights[:2]), Reader(*model.weights[2:4]), ([], [])
        states = np.concatenate([forth.read(x, traces[0]), back.read(x[:, ::-1], traces[1])[:, ::-1]], axis=2)
        wrong = _softmax(states @ model.weights[4] + model.weights[5])
        wrong[np.arange(len(x)), :, y] -= 1
        wrong /= wrong.shape[0] * wrong.shape[1]
        above = wrong @ model.weights[4].T
        slopes = [*forth.learn(x, traces[0], above[:, :, :n]), *back.learn(x[:, ::-1], traces[1], above[:, ::-1, n:]),
                  np.einsum("ntd,ntk->dk", states, wrong), wrong.sum(axis=(0, 1))]
        rate = 0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for w, m, s, slope in zip(model.weights, moved, spread, slopes):
            m += 0.1 * (slope - m)
            s += 0.001 * (slope ** 2 - s)
            w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return model


def fit_languages(labelled: DataFrame, documents: int = DOCUMENTS, words: int = WORDS) -> LanguageModel:
    """A model from ``labelled`` (text, lang); rows without a language are left out.

    It learns from about ``documents`` of them, chosen by a hash of the text, and their
    ``words`` commonest words, as many of each language. Their shares come from all rows.
    """
    checkpoint_root(labelled.sparkSession)
    rows = labelled.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("text"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().orderBy("lang").collect()}
    total = sum(counts.values())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, at = _lower(batch.column("text"))
            starts, lengths, where = word_spans(data, at, LETTERS, PIECE)
            whole, langs = data.tobytes(), np.repeat(np.array(batch.column("lang").to_pylist(), object), np.diff(where))
            found = pd.DataFrame({"lang": langs, "word": [whole[a:a + n] for a, n in zip(starts.tolist(), lengths.tolist())]}).value_counts()
            yield pa.RecordBatch.from_arrays([pa.array(found.index.get_level_values(0), pa.string()), pa.array(found.index.get_level_values(1), pa.binary()), pa.array(found.to_numpy(), pa.int64())],
                                             ["lang", "word", "n"])

    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(max(total, 1))) < documents)
    found = sample.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    found = found.withColumn("place", F.row_number().over(most)).where(F.col("place") <= words // max(len(counts), 1)).orderBy("lang", "place").toPandas()
    numbers = {lang: i for i, lang in enumerate(counts)}
    # A common word counts more than a rare one, but less than its share of the text.
    weight = np.sqrt(found.n.to_numpy(float))
    weight /= pd.Series(weight).groupby(found.lang.to_numpy()).transform("sum").to_numpy() if len(found) else 1
    return train([bytes(w) for w in found.word], found.lang.map(numbers).to_numpy(int), weight, {lang: n / total for lang, n in counts.items()})


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and its ``score``, from 0 to 1, for each whole text.

    A text without any letter, and a null one, is ``und`` with score 0; so is every
    text if the model knows no language.
    """
    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        texts = pa.array(texts, pa.large_string(), from_pandas=True)
        known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
        if not known.any():
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
        pooled = model.pooled(texts)
        best = pooled.argmax(axis=1)
        return pd.DataFrame({"lang": np.where(known, np.array(model.languages, object)[best], "und"), "score": np.where(known, pooled.max(axis=1), 0.0)})

    return of(text)
