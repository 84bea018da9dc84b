"""Documents packed into as few token sequences of one length as possible.

What counts is only how many pieces there are of each length. Patterns that fill
a sequence are found by a knapsack over prices, the prices follow multiplicatively
what is still left, and the pattern counts are rounded down; best fit packs the rest.
"""

from __future__ import annotations

import functools
import json
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamlens.session import checkpoint_root

#: Words whose ids a task remembers; the memory is emptied when full.
REMEMBERED = 300_000
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII marks without the apostrophe, which may begin an ending like 's.
_MARKS = r"!-&(-/:-@\[-`{-~"


class WordIds(dict):
    """Token ids of texts, word by word, as little-endian unsigned 32-bit bytes.

    For tokenizer files whose splitting never joins what a space or newline parts.
    Words of Latin letters, with marks like ``.`` or ``!!`` at most behind them, go straight
    to the merge model if the file splits at letters and lowers case; all others are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            plan = json.load(f)
        self.direct = "Lowercase" in json.dumps(plan["normalizer"]) and "[\\\\p{L}]+" in json.dumps(plan["pre_tokenizer"])
        letters = [chr(c) for c in range(0xC0, 0x100)]
        self.table = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}) if self.direct else {}
        self.plain = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)").fullmatch
        self.merged = self.tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        """The ids of a word not met before, which are then remembered."""
        if not word:
            return b""
        if self.direct and word.isascii() and word.isalpha():
            ids = [t.id for t in self.merged(word.lower())]
        elif not self.direct or (match := self.plain(word)) is None:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        elif match[2]:
            self[word] = found = self[match[1]] + self[match[2]]
            return found
        else:
            ids = [t.id for t in self.merged(word.lower().translate(self.table))]
        self[word] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def of_text(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@functools.cache
def word_ids(path: str) -> WordIds:
    return WordIds(path)


def cut_documents(docs: DataFrame, tokenizer: str, room: int, end_id: int) -> DataFrame:
    """A row per piece: doc_id, piece, start, length, ids_crc32. A document is its ids and ``end_id``."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = word_ids(tokenizer).of_text(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[at:at + 4 * room]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 5, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _fill(prices: np.ndarray, lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Dearest filling of every capacity up to ``room``, and the length put in last (0: none)."""
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    fits = np.searchsorted(lengths, np.arange(room + 1), "right")
    for c in range(1, room + 1):
        n = fits[c]
        if n:
            worth = prices[:n] + best[c - lengths[:n]]
            k = int(worth.argmax())
            best[c], last[c] = worth[k], lengths[k]
    return best, last


def plan_patterns(counts: dict[int, int], room: int, rounds: int = 60) -> list[tuple[int, dict[int, int]]]:
    """(sequences, pieces of each length in one) so that every piece has its place.

    The work depends on the number of lengths, at most ``room``, and not on that of the pieces.
    """
    lengths = np.array(sorted(k for k in counts if k < room), np.int64)
    wanted = np.array([counts[k] for k in lengths], float)
    left, used = wanted.copy(), defaultdict(float)
    weights = np.ones(len(lengths))
    for _ in range(rounds if len(lengths) else 0):
        open_ = left >= 0.5
        if not open_.any():
            break
        own = lengths[open_]
        prices = own * weights[open_] / room
        best, last = _fill(prices, own, room)
        index = {int(k): i for i, k in enumerate(lengths)}
        price = dict(zip(own.tolist(), prices))
        for first in own[::-1].tolist():  # each length heads the dearest pattern that holds it
            if price[first] + best[room - first] < 0.98 * best[room]:
                continue
            pattern, rest = defaultdict(int, {first: 1}), room - first
            while rest and last[rest]:
                pattern[int(last[rest])] += 1
                rest -= int(last[rest])
            times = min(left[index[k]] / n for k, n in pattern.items())
            if not rest and times > 0:
                used[tuple(sorted(pattern.items()))] += times / 2
                for k, n in pattern.items():
                    left[index[k]] -= n * times / 2
        share = left / wanted
        weights *= np.exp(0.5 * (share - share[open_].mean()))
        weights /= weights[open_].mean()
    plan, rest_of = [(counts[room], {room: 1})] if counts.get(room) else [], {int(k): int(n) for k, n in zip(lengths, wanted)}
    for pattern, times in used.items():
        if times >= 1:
            plan.append((int(times), dict(pattern)))
            for k, n in pattern:
                rest_of[k] -= n * int(times)
    return plan + _best_fit(rest_of, room)


def _best_fit(counts: dict[int, int], room: int) -> list[tuple[int, dict[int, int]]]:
    """Longest pieces first, each into the fullest sequence that still has room; equal sequences together."""
    gaps: list[dict[tuple, int]] = [{} for _ in range(room + 1)]  # by free room: contents and number of such sequences
    for length in sorted((k for k, n in counts.items() if n > 0), reverse=True):
        n = counts[length]
        gap = length
        while n:
            while gap <= room and not gaps[gap]:
                gap += 1
            if gap > room:
                fit = room // length
                held, each, many = (), fit if n >= fit else n, max(n // fit, 1)
            else:
                held, many = gaps[gap].popitem()
                each = min(gap // length, n)
                if many * each > n:
                    some = max(n // each, 1)
                    gaps[gap][held] = many - some
                    many = some
            free = room - sum(k * m for k, m in held) - length * each
            now = (*held, (length, each))
            gaps[free][now] = gaps[free].get(now, 0) + many
            n -= many * each
            gap = length
    merged = []
    for own in gaps:
        for held, many in own.items():
            merged.append((many, dict(held)))
    return merged


def pack(docs: DataFrame, tokenizer: str, room: int = 2048, end_id: int = 0, blocks: int = 256) -> DataFrame:
    """Every document (doc_id, text) as pieces placed in sequences of at most ``room`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only
    documents longer than ``room`` are cut. A null text is empty and has the end id alone.
    ``tokenizer`` is a file that every machine has.
    """
    checkpoint_root(docs.sparkSession)
    pieces = cut_documents(docs, tokenizer, room, end_id)
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(blocks))).checkpoint()
    per = pieces.groupBy("length", "block").count()
    counts = {r.length: r.n for r in per.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `room` rows
    by_length, sequence = defaultdict(list), 0
    ranked: dict[int, int] = defaultdict(int)
    for many, pattern in plan_patterns(counts, room):
        offset = 0
        for length, each in pattern.items():
            by_length[length].append((ranked[length], sequence, offset, each))
            ranked[length] += many * each
            offset += length * each
        sequence += many
    places = {k: np.array(v, np.int64) for k, v in by_length.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(lengths), 2), np.int64)
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        for length in np.unique(lengths):
            here = lengths == length
            first, sequence, offset, each = places[int(length)][np.searchsorted(places[int(length)][:, 0], ranks[here], "right") - 1].T
            beyond = ranks[here] - first
            out[here] = np.stack([sequence + beyond // each, offset + beyond % each * length], axis=1)
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    # A piece's rank among those of its length: pieces in earlier blocks, and earlier ones in its own.
    w = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per.select("length", "block", F.coalesce(F.sum("count").over(w), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("length", "block").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranks = pieces.withColumn("own", own).join(earlier, ["length", "block"])
    placed = ranks.withColumn("at", place("length", (F.col("earlier") + F.col("own")).cast("long")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
