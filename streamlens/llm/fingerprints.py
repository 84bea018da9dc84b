"""Document fingerprints whose size follows the text, for estimates of containment.

A fingerprint keeps every shingle hash below a fixed share of the hash range.
The same hashes survive in every text, so fingerprints can be merged by union,
and a short text can be found inside a far longer one.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.shingles import shingle_sets

#: One hash in SCALE is kept, of every text alike. Three words let even half a short sentence match.
SCALE, WIDTH = 4, 3


def encode(hashes: np.ndarray) -> str:
    """A fingerprint as text: of each hash below 1/SCALE of the range, its 32 highest bits that vary, in base 64."""
    kept = hashes[hashes < np.uint64(2**64 // SCALE)] >> np.uint64(32 - SCALE.bit_length() + 1)
    return base64.b64encode(np.unique(kept).astype("<u4").tobytes()).decode()


def decode(text: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text or ""), "<u4")


def containment_of(a: str | None, b: str | None) -> float:
    """Share of the smaller fingerprint found in the other.

    1 for equal fingerprints, those of two empty texts included; 0 if only one has hashes.
    """
    if (a or "") == (b or ""):
        return 1.0
    x, y = decode(a), decode(b)
    if not len(x) or not len(y):
        return 0.0
    return len(np.intersect1d(x, y, assume_unique=True)) / min(len(x), len(y))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column; that of a null text is that of an empty one."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([encode(s) for s in shingle_sets(texts, WIDTH)], pa.string())

    return of(text)


def containment(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of the smaller text's shingles that the other has."""

    @F.arrow_udf("double")
    def of(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([containment_of(p, q) for p, q in zip(x.to_pylist(), y.to_pylist())], pa.float64())

    return of(a, b)


def likened_fingerprint(text: Column, other: Column) -> Column:
    """A struct of the ``fingerprint`` of a text column and its containment with another fingerprint, ``near``."""

    @F.arrow_udf("fingerprint string, near double")
    def of(texts: pa.Array, others: pa.Array) -> pa.Array:
        own = [encode(s) for s in shingle_sets(texts, WIDTH)]
        near = [containment_of(p, q) for p, q in zip(own, others.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(own, pa.string()), pa.array(near, pa.float64())], ["fingerprint", "near"])

    return of(text, other)


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts together, from theirs alone; a null one adds nothing."""

    @F.arrow_udf("string")
    def of(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(np.union1d(decode(p), decode(q)).astype("<u4").tobytes()).decode() for p, q in zip(x.to_pylist(), y.to_pylist())], pa.string())

    return of(a, b)


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text in column ``into``, replacing one of that name."""
    return docs.withColumn(into, fingerprint(F.col(text)))
