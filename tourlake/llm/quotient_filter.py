"""A counting quotient filter of 64-bit fingerprints that loses nothing when merged.

A fingerprint is cut into a quotient and a remainder. The filter stores one bit
for each quotient that occurs, the remainders in order, one bit at the end of
each quotient's run, and a count for each remainder. Together these give the
fingerprints back, in ascending order, so filters of any size merge like sorted
lists and the result can take more quotient bits.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

ROW = "quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary, length long"


def _planes(values: np.ndarray) -> bytes:
    """64-bit values with their first bytes together, then their second, and so on: unused bytes compress away."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


@dataclass
class QuotientFilter:
    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> QuotientFilter:
        """Build from fingerprints in any order, each counted once or as often as ``counts`` says."""
        values, at = np.unique(fingerprints.astype(np.uint64), return_inverse=True)
        total = np.bincount(at, weights=counts, minlength=len(values)).astype(np.int64)
        bits = max(1, int(len(values)).bit_length())
        low = np.uint64(64 - bits)
        quotients = (values >> low).astype(np.int64)
        occupied = np.zeros(1 << bits, bool)
        occupied[quotients] = True
        ends = np.append(quotients[1:] != quotients[:-1], True)[: len(values)]
        return cls(bits, occupied, ends, values & ((np.uint64(1) << low) - np.uint64(1)), total)

    def fingerprints(self) -> np.ndarray:
        """All distinct fingerprints, ascending."""
        run = np.cumsum(self.run_ends) - self.run_ends
        quotients = np.flatnonzero(self.occupied)[run].astype(np.uint64)
        return quotients << np.uint64(64 - self.quotient_bits) | self.remainders

    def row(self) -> dict:
        return {
            "quotient_bits": self.quotient_bits,
            "occupied": np.packbits(self.occupied).tobytes(),
            "run_ends": np.packbits(self.run_ends).tobytes(),
            "remainders": _planes(self.remainders),
            "counts": _planes(self.counts),
            "length": len(self.counts),
        }

    @classmethod
    def from_row(cls, row: dict) -> QuotientFilter:
        bits = lambda name, n: np.unpackbits(np.frombuffer(row[name], np.uint8), count=n).astype(bool)
        return cls(
            row["quotient_bits"], bits("occupied", 1 << row["quotient_bits"]), bits("run_ends", row["length"]),
            _from_planes(row["remainders"], np.uint64), _from_planes(row["counts"], np.int64))


def merge(filters: Iterable[QuotientFilter]) -> QuotientFilter:
    """One filter with the sum of all counts."""
    filters = list(filters)
    return QuotientFilter.of(
        np.concatenate([np.zeros(0, np.uint64), *(f.fingerprints() for f in filters)]),
        np.concatenate([np.zeros(0, np.int64), *(f.counts for f in filters)]))
