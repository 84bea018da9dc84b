"""Word shingles of texts as 64-bit hashes, computed on Arrow buffers inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in runs of about this many bytes, which bounds a task's memory.
RUN_BYTES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    return h ^ (h >> np.uint64(29))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def runs(at: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last text of each run of about RUN_BYTES."""
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + RUN_BYTES, "right")) - 1)
        yield first, last
        first = last


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, with A-Z in lower case, and where each text's words begin."""
    gap = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    begins = ~gap
    begins[1:] &= gap[:-1]
    edge = at[:-1][at[:-1] < at[1:]]
    begins[edge] = ~gap[edge]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    values = np.where(gap, 0, lower.astype(np.uint64) + np.uint64(1))
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    weights = np.full(int(lengths.max()), _BASE).cumprod(dtype=np.uint64)
    hashes = np.add.reduceat(values[starts[0]:] * weights[place], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, at)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Per text, its distinct shingles of ``width`` words as sorted 64-bit hashes.

    Words are runs of characters other than space and the controls from tab to
    carriage return. Fewer words than ``width`` make one shingle; none, no shingle.
    """
    data, at = utf8(texts)
    factors = np.full(width, _MIX).cumprod(dtype=np.uint64)
    for first, last in runs(at):
        part = at[first:last + 1]
        words, where = _words(data[part[0]:part[-1]], part - part[0])
        for a, b in zip(where[:-1], where[1:]):
            own = words[a:b]
            size = min(width, len(own))
            if not size:
                yield own
                continue
            joined = np.full(len(own) - size + 1, np.uint64(size))
            for k in range(size):
                joined += own[k:len(own) - size + 1 + k] * factors[k]
            yield np.unique(mix(joined))
