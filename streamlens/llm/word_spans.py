"""Where the words of many texts lie in their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

#: Which bytes stand for letters: a-z (after lower-casing) and all that encode characters beyond ASCII.
LETTERS = np.isin(np.arange(256), [*range(0x61, 0x7B), *range(0x80, 0x100)])
DIGITS = np.isin(np.arange(256), range(0x30, 0x3A))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """``data`` with A-Z in lower case and all other bytes unchanged."""
    return data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)


def word_spans(data: np.ndarray, at: np.ndarray, kinds: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of every run of bytes of the given ``kinds``, and where each text's runs begin.

    ``at`` is where the texts begin and end in ``data``; no run crosses it. With
    ``most``, a longer run is cut into runs of that length.
    """
    inside = np.concatenate([[False], kinds[data], [False]])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = at[1:-1]
    begins[edges] = inside[edges + 1]
    ends[edges] = inside[edges]
    starts, stops = np.flatnonzero(begins[:-1]), np.flatnonzero(ends)
    lengths = stops - starts
    if most and len(lengths) and lengths.max() > most:
        parts = -(-lengths // most)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, stops = np.repeat(starts, parts) + nth * most, np.repeat(stops, parts)
        lengths = np.minimum(stops - starts, most)
    return starts, lengths, np.searchsorted(starts, at)
