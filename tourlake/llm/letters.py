"""Hashed character n-grams of whole texts, as NumPy arrays.

Texts are lower-cased and every white-space character counts as a space, so an
n-gram can reach over a word edge but never over the end of a text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP, _LAST = np.uint32(0x01000193), np.uint32(0x9E3779B1)


@cache
def _values() -> np.ndarray:
    """A scrambled 32-bit value for each code point; all white space has one value."""
    x = np.arange(0x110000, dtype=np.uint32)
    for c in (9, 10, 11, 12, 13, 0x85, 0xA0, 0x2028, 0x2029, 0x3000):
        x[c] = 32
    x = (x + np.uint32(1)) * np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def ngrams(texts: pa.Array, sizes: Sequence[int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size (ascending): the ``bits``-bit hash of every n-gram, and where each text's begin.

    The second array has one entry more than there are texts.
    """
    lowered = pc.utf8_lower(texts)
    points = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(lowered).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    values = _values()[points]
    rolled, size = values, 1
    for wanted in sizes:
        while size < wanted:
            rolled = rolled[:-1] * _STEP + values[size:] if len(rolled) else rolled
            size += 1
        kept = np.ones(len(rolled), bool)
        for k in range(1, wanted):  # n-grams that begin in one text and end in another
            last = ends[:-1] - k
            kept[last[(last >= 0) & (last < len(kept))]] = False
        starts = np.zeros(len(texts) + 1, np.int64)
        # Texts shorter than the n-gram are crossed by the same positions, so count what is left.
        before = np.concatenate([[0], np.cumsum(kept)])
        starts[1:] = before[np.minimum(ends, len(kept))]
        yield (rolled[kept] * _LAST) >> np.uint32(32 - bits), starts


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's values."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[starts[1:]] - total[starts[:-1]]
