"""Documents drawn so that their words resemble a target corpus.

Words and word pairs are counted in hashed buckets, in all documents and in the
target. A bucket's gain is its log ratio between the two; a document's weight is
the mean gain of its features. Random noise added to the weights turns a plain
ranking into a draw without replacement, and a radix sort that Spark distributes
ranks the documents.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.shingles import runs, utf8
from streamlens.llm.word_spans import DIGITS, LETTERS, lower_ascii, word_spans
from streamlens.session import checkpoint_root

BUCKETS = 10_000
#: Bits of the sort key that one pass looks at, and rows whose places are counted together.
DIGIT, BLOCK = 12, 65_536
#: Bytes of a word up to which all words are hashed side by side.
SIDE_BY_SIDE = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def _continued(states: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of what each of ``states`` stands for, followed by the word at ``starts``."""
    order = np.argsort(-lengths, kind="stable")
    state, place, length = ~states[order], starts[order], lengths[order]
    for k in range(min(int(length[0]) if len(length) else 0, SIDE_BY_SIDE)):
        n = np.searchsorted(-length, -k)
        own = state[:n]
        state[:n] = _CRC[(own ^ data[place[:n] + k]) & 255] ^ (own >> 8)
    state = ~state
    for i in range(np.searchsorted(-length, -SIDE_BY_SIDE)):
        state[i] = zlib.crc32(data[place[i] + SIDE_BY_SIDE:place[i] + length[i]].tobytes(), int(state[i]))
    out = np.empty_like(state)
    out[order] = state
    return out


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: the buckets of their words, those of their word pairs, and where each text's words begin.

    The pair at place i is that of words i and i + 1; across two texts it has bucket -1.
    """
    data, at = utf8(texts)
    for first, last in runs(at):
        part = lower_ascii(data[at[first]:at[last]])
        starts, lengths, where = word_spans(part, at[first:last + 1] - at[first], LETTERS | DIGITS)
        words = _continued(np.zeros(len(starts), np.uint32), part, starts, lengths)
        spaced = ~(_CRC[(~words[:-1] ^ np.uint32(32)) & 255] ^ (~words[:-1] >> 8))
        pairs = (_continued(spaced, part, starts[1:], lengths[1:]) % BUCKETS).astype(np.int64)
        crossing = where[1:-1] - 1
        pairs[crossing[(crossing >= 0) & (crossing < len(pairs))]] = -1
        yield (words % BUCKETS).astype(np.int64), pairs, where


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (text) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for words, pairs, _ in features(batch.column("text")):
                total += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs + 1, minlength=BUCKETS + 1)[1:]
        own = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total[own])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times each bucket's log ratio of smoothed shares, target to source, rounded down."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel-distributed number that seed and id determine, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def scored(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every document (doc_id, text)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, total = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for words, pairs, where in features(batch.column("text")):
                # A text's pairs stand at the places of its words but the last; pairs across texts gain nothing.
                own = gains[words]
                own[:-1] += np.where(pairs < 0, 0, gains[pairs])
                sums = np.concatenate([[0], np.cumsum(own)])
                n.append(np.diff(where))
                total.append(np.diff(sums[where]))
            words, total = np.concatenate(n), np.concatenate(total)
            count = np.maximum(2 * words - 1, 0)
            weight = total // np.maximum(count, 1)
            drawn = np.array([noise(d, seed) for d in batch.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (words, count, weight, weight + drawn))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long, score long")


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits of the composite key, last ones first, without bits that all rows have alike."""
    varying = rows.agg(*(F.bit_or(k).bitwiseXOR(F.bit_and(k)).alias(k) for k in keys)).first()
    layout, total = [], 0
    for k in reversed(keys):
        width = ((varying[k] or 0) % 2**64).bit_length()
        layout.append((k, total, width))
        total += width
    size = -(-total // max(-(-total // DIGIT), 1))
    digits = []
    for low in range(0, total, max(size, 1)):
        digit = F.lit(0).cast("long")
        for k, a, width in layout:
            first, last = max(low, a), min(low + size, a + width)
            if first < last:
                part = F.shiftrightunsigned(k, first - a).bitwiseAND(F.lit(2 ** (last - first) - 1))
                digit = digit + F.shiftleft(part, first - low)
        digits.append(digit)
    return digits


def radix_ranks(rows: DataFrame, keys: list[str], block: int = BLOCK) -> DataFrame:
    """``rows`` with their ``rank`` from 1 by ``keys``, which count as unsigned 64-bit numbers.

    A radix sort from the last digit to the first. In each pass, a row's new place is
    the number of rows with smaller digits, plus those of its digit in earlier
    blocks, plus those before it in its own block. All three are counted in
    parallel, and no task holds more than a block's rows of one digit. Rows equal in
    all keys get successive ranks.
    """
    checkpoint_root(rows.sparkSession)
    columns, digits = rows.columns, _digits(rows, keys)
    blocks = max(-(-rows.count() // block), 1)
    # At first, rows stand in the order of a hash, which a repeated task gives them again.
    placed = rows.withColumn("_place", F.xxhash64(*columns)).withColumn("_block", F.pmod("_place", F.lit(blocks)))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    for digit in digits or [F.lit(0).cast("long")]:
        placed = placed.withColumn("_digit", digit)
        counts = placed.groupBy("_digit", "_block").agg(F.count("*").alias("_n")).checkpoint()
        smaller = counts.groupBy("_digit").agg(F.sum("_n").alias("_all"))  # 2 ** DIGIT rows at most
        smaller = smaller.select("_digit", F.coalesce(F.sum("_all").over(before(Window.orderBy("_digit"))), F.lit(0)).alias("_smaller"))
        earlier = F.coalesce(F.sum("_n").over(before(Window.partitionBy("_digit").orderBy("_block"))), F.lit(0))
        offsets = counts.withColumn("_earlier", earlier).join(smaller, "_digit").select("_digit", "_block", (F.col("_earlier") + F.col("_smaller")).alias("_offset"))
        own = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_place")) - 1
        placed = placed.withColumn("_own", own).join(offsets, ["_digit", "_block"]).select(*columns, (F.col("_offset") + F.col("_own")).alias("_place"))
        placed = placed.withColumn("_block", F.floor(F.col("_place") / block)).checkpoint()
    return placed.select(*columns, (F.col("_place") + 1).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """A draw of ``percent`` of ``docs`` (doc_id, text) whose words resemble the texts of ``target`` (text).

    Returns doc_id, n_features, weight, score and rank for every row of ``docs``;
    rank is null for what isn't drawn. Only documents of ``least_words`` words or more
    can be drawn. Higher scores come first, then smaller ids, null ids last. Null and
    empty texts have no features and weight 0. Repeated rows are drawn each by
    itself. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    rows = scored(docs, gains, seed).checkpoint()
    fit = rows.where(F.col("n_words") >= least_words)
    top, n = fit.agg(F.max("score"), F.count("*")).first()
    # As unsigned numbers, ids flip their sign bit to keep their order.
    last = F.coalesce("doc_id", F.lit(2**63 - 1)).bitwiseXOR(F.lit(-2**63))
    keyed = fit.withColumns({"_down": F.lit(top or 0) - F.col("score"), "_id": last})
    drawn = F.when(F.col("rank") <= percent * n // 100, F.col("rank"))
    ranked = radix_ranks(keyed, ["_down", "_id"]).withColumn("rank", drawn)
    rest = rows.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(columns).unionByName(rest.select(columns))
