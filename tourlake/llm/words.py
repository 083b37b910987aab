"""Words of Arrow text columns as NumPy arrays, for the Python stages of the text operators.

A word is a run of characters other than ASCII white space. Distinct words are
kept once per slice, so per-word work (hashing, lookups) runs on the vocabulary
and not on every occurrence.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tourlake.session import ship_package

#: Text bytes handled at once inside a task; bounds the task's memory whatever the batch size.
SLICE_BYTES = 1 << 20

#: Bytes of an Arrow batch on its way to a task, where the session sets no limit of its own.
BATCH_BYTES = 4 << 20
#: Rows that Spark decodes at once from Parquet; whole texts of its default of 4096 rows fill the heap with large arrays.
READ_ROWS = 256
_LIMITS = {"spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES, "spark.sql.parquet.columnarReaderBatchSize": READ_ROWS}

#: A word, for functions that take a pattern.
WORD = r"[^\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def prepare_python(spark: SparkSession) -> None:
    """Ready a session for Python stages over texts: ship the package and keep batches of long texts small.

    The limits hold for the whole session from then on, unless it sets its own.
    """
    ship_package(spark)
    for name, limit in _LIMITS.items():
        if name not in spark.conf.getAll:
            spark.conf.set(name, str(limit))


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    codes: np.ndarray  # index into vocabulary, one per word
    starts: np.ndarray  # first word of each text; one more entry than texts
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def rows(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)


def _return_memory() -> None:
    """Give freed memory back to the system: worker processes live on, beside those of later stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column with null read as empty text."""
    column = batch.column(name)
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(batches: Iterable[pa.RecordBatch], name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(name)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            yield batch.slice(a, b - a)
    _return_memory()


def split_words(texts: pa.Array) -> Words:
    """Words of each text (null: none)."""
    lists = pc.ascii_split_whitespace(texts)
    flat, parents = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    filled = pc.not_equal(pc.binary_length(flat), 0)
    if not pc.all(filled).as_py():
        flat, parents = flat.filter(filled), parents[filled.to_numpy(zero_copy_only=False)]
    encoded = flat.dictionary_encode()
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.bincount(parents, minlength=len(texts)), out=starts[1:])
    return Words(encoded.indices.to_numpy().astype(np.int64), starts, encoded.dictionary)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches all output bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, equal on every machine."""
    import xxhash

    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(s) for s in strings.cast(pa.large_binary()).to_pylist()), np.uint64, len(strings))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Order-dependent hash of each run of ``size`` neighbouring 64-bit values."""
    n = max(0, len(values) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out *= _MIX
        out += values[i : i + n]
    return mix(out)


def inside(starts: np.ndarray, size: int) -> np.ndarray:
    """Whether each window of ``size`` words over a slice stays within one text."""
    n = max(0, int(starts[-1]) - size + 1)
    ok = np.ones(n, bool)
    for k in range(1, size):
        first = starts[1:-1] - k
        ok[first[(first >= 0) & (first < n)]] = False
    return ok
