"""Find stretches of text that repeat themselves over and over, and keep their first round.

Squares, two equal neighbouring stretches, are caught while words are appended. Whenever a block
of 2^k words is complete, a catcher is set on it: the next 2^(k+1) words advance a comparison of
the text's last 2^k words with the block, and a match tells that the text may repeat with the
distance between the two. Any long repetition holds a complete block near its start, so every one
is caught by the catchers of its own scale. Squares that go on merge into one run.

All catchers of one size advance together, as array operations over the words of many texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tourlake.llm import words

#: A run repeats its period this many times at least, and has this many words at least.
TIMES = 4
LEAST_WORDS = 6

RESULT = "runs array<struct<start: long, length: long, period: long>>, collapsed string"

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two views."""
    n, done, step = min(len(a), len(b)), 0, 64
    while done < n:
        different = a[done : min(n, done + step)] != b[done : min(n, done + step)]
        if different.any():
            return done + int(different.argmax())
        done, step = done + step, 2 * step
    return n


def find_runs(codes: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs (start, end, smallest period) in a row of word codes, by start.

    ``longest`` is the length of the longest text in it. Codes that occur once keep texts apart.
    """
    n = len(codes)
    hashes = words.mix(codes.astype(np.uint64) + np.uint64(1))
    prefix, powers = np.zeros(n + 1, np.uint64), np.ones(n + 1, np.uint64)
    np.cumprod(np.full(n, _BASE), out=powers[1:])
    # A stretch's hash is the difference of two prefix sums, brought to the same power.
    np.cumsum(hashes * powers[:-1], out=prefix[1:])
    caught: list[tuple[int, int, int]] = []
    reach = np.zeros(n, np.int64)  # furthest end of the repetitions around each word
    size, blocks = 1, hashes
    while TIMES * size <= longest:
        seen = blocks[size:]
        at = np.flatnonzero(seen == np.repeat(blocks[::size], size)[: len(seen)])
        start, period = at // size * size, size + at % size
        # From the block on, TIMES - 1 periods lie within the run.
        shared = (TIMES - 2) * period
        fits = start + period + shared <= n
        start, period, shared = start[fits], period[fits], shared[fits]
        same = (prefix[start + shared] - prefix[start]) * powers[period] == (
            prefix[start + period + shared] - prefix[start + period])
        same &= reach[start] < start + period + shared
        order = np.lexsort((start[same], period[same]))
        for i, q in zip(start[same][order].tolist(), period[same][order].tolist(), strict=True):
            if reach[i] >= i + (TIMES - 1) * q:
                continue  # part of a run with this period or a divisor of it
            end = i + q + _equal_length(codes[i:], codes[i + q :])
            begin = i - _equal_length(codes[:i][::-1], codes[: i + q][::-1])
            reach[begin:end] = np.maximum(reach[begin:end], end)
            if end - begin >= max(LEAST_WORDS, TIMES * q):
                caught.append((begin, end, q))
        if 2 * size > n:
            break
        blocks = words.mix(blocks[:-size] * _BASE + blocks[size:])
        size *= 2
    return sorted(caught)


def _collapse(texts: pa.Array) -> pa.StructArray:
    found = words.split_words(texts)
    counts = found.counts
    # One code of its own after each text keeps runs within texts.
    own = np.arange(len(texts), dtype=np.int64)
    codes = np.insert(found.codes, found.starts[1:], own + len(found.vocabulary))
    first = found.starts[:-1] + own
    runs = np.array(find_runs(codes, int(counts.max(initial=0))), np.int64).reshape(-1, 3)
    text_of = np.searchsorted(first, runs[:, 0], "right") - 1
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 1], -1)
    kept = np.delete(np.cumsum(edges[:-1]) == 0, first + counts)
    offsets = np.concatenate([[0], np.cumsum(kept)])[found.starts]
    remaining = found.vocabulary.take(pa.array(found.codes[kept]))
    text = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), remaining.cast(pa.string())), " ")
    places = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[text_of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
        ["start", "length", "period"])
    run_offsets = np.concatenate([[0], np.cumsum(np.bincount(text_of, minlength=len(texts)))]).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(run_offsets), places), text], ["runs", "collapsed"])


def collapse_runs(text: Column | str, spark: SparkSession) -> Column:
    """The runs of each whole text, and its words without their repetitions, joined by one space.

    A run is a stretch of words that repeats with its smallest ``period``, ``TIMES`` times and
    ``LEAST_WORDS`` words at least, and goes on as far as it repeats. Of each run the first period
    stays. ``start`` counts words from 0. Null and empty texts have no runs and collapse to an empty
    text. Each row is handled on its own.
    """
    words.prepare_python(spark)

    @F.arrow_udf(f"struct<{RESULT}>")
    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [_collapse(words.text_column(s, "text")) for s in words.slices([batch], "text")]
        return pa.concat_arrays(parts) if parts else _collapse(pa.array([], pa.large_string()))

    return run(text)
