"""Cut passages that an earlier document already has, byte for byte.

A document whose whole text an earlier one has is set aside first. Among the others, a passage
counts as repeated if it is at least 50 bytes long. Every window of
50 bytes has an anchor: its substring of 16 bytes with the smallest hash. Equal
windows have equal anchors at the same place, so only windows whose anchor
occurs in more than one document are looked at, and equal ones meet by their
anchor. There they are sorted and each is held against the smallest document id
that has it. Windows of very common anchors meet one by one, by their own hash,
and each task first reduces equal ones to the smallest id it has seen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.llm import words
from tourlake.llm.exact_dedup import repeated_fingerprints
from tourlake.llm.routing import column_is_in, column_may_be_in, may_be_in
from tourlake.session import materialize

WINDOW, ANCHOR = 50, 16
RESULT = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text")

_BYTES = words.mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
#: Text bytes whose windows are hashed at once, and bytes of passages that travel or are compared at once.
_SLICE, _CHUNK = 1 << 20, 2 << 20
#: Documents with an anchor above which its windows are dealt one by one.
COMMON = 5000
#: Windows of common anchors that a task remembers; after that it starts anew and sends some again.
_REMEMBERED = 1 << 18
#: Bits of an anchor's hash that tell repeated anchors; a few others pass too and are sorted out later.
_ANCHOR_BITS = np.uint64(0xFFFFFFFFFFF << 20)


def rolling(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each run of ``size`` bytes, built from runs of doubled length."""
    runs, length = _BYTES[data], 1
    factor = 0x9E3779B97F4A7C15
    out, done = None, 0
    while True:
        if size & length:  # put this power of two after what is there
            if out is None:
                out = runs
            else:
                n = max(0, len(data) - done - length + 1)
                out = out[:n] * np.uint64(factor) + runs[done : done + n]
            done += length
        if done == size:
            return words.mix(out)
        n = max(0, len(runs) - length)
        runs = runs[:n] * np.uint64(factor) + runs[length : length + n]
        factor, length = factor * factor % (1 << 64), length * 2


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    length = 1
    while 2 * length <= size:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


@dataclass
class Anchored:
    """Runs of neighbouring windows that share an anchor."""

    anchors: np.ndarray
    rows: np.ndarray  # text of each run
    starts: np.ndarray  # first byte of the first window, over the whole slice
    windows: np.ndarray  # number of windows


def anchored(data: np.ndarray, offsets: np.ndarray) -> Anchored:
    """Anchors of all windows that lie within one text; ``offsets`` has the texts' first bytes and the end."""
    none = np.zeros(0, np.int64)
    if len(data) < WINDOW:
        return Anchored(none.astype(np.uint64), none, none, none)
    hashed = rolling(data, ANCHOR)
    bits = np.uint64(len(data).bit_length())
    places = np.arange(len(hashed), dtype=np.uint64)
    least = _sliding_least(hashed >> bits << bits | places, WINDOW - ANCHOR + 1)
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    place[np.arange(len(place)) + WINDOW > offsets[1:][row]] = -1
    change = np.flatnonzero(place[1:] != place[:-1]) + 1
    starts = np.concatenate([[0], change])
    windows = np.diff(np.concatenate([starts, [len(place)]]))
    inside = place[starts] >= 0
    starts, windows = starts[inside], windows[inside]
    # Anchors have small hashes by choice; scrambled anew they spread evenly.
    return Anchored(words.mix(hashed[place[starts]]), row[starts], starts, windows)


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and their offsets."""
    texts = pa.concat_arrays([column])  # a slice without its parent's data
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def _anchor_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Anchors of each text, each once."""
    for piece in words.slices(batches, "text", _SLICE):
        found = anchored(*_bytes(words.text_column(piece, "text")))
        order = np.lexsort((found.anchors, found.rows))
        anchors, rows = found.anchors[order] & _ANCHOR_BITS, found.rows[order]
        yield anchors[np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])[: len(anchors)]]


def _ranges(row: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbouring repeated windows of a passage (``row``)."""
    at = np.flatnonzero(repeated)
    new = np.concatenate([[True], (at[1:] != at[:-1] + 1) | (row[at[1:]] != row[at[:-1]])])[: len(at)]
    return at[new], at[np.concatenate([new[1:], [True]])[: len(at)]]


class _Reduced:
    """The smallest rank that one task has seen for each window of common anchors."""

    def __init__(self) -> None:
        self.windows, self.ranks = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def least(self, windows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Take up new windows; the smallest rank so far for each of them."""
        if len(self.windows) > _REMEMBERED:
            self.__init__()
        both, rank = np.concatenate([self.windows, windows]), np.concatenate([self.ranks, ranks])
        order = np.lexsort((rank, both))
        both, rank = both[order], rank[order]
        first = np.concatenate([[True], both[1:] != both[:-1]])
        self.windows, self.ranks = both[first], rank[first]
        return self.ranks[np.searchsorted(self.windows, windows)]


def _single_windows(
    data: np.ndarray, found: Anchored, use: np.ndarray, offsets: np.ndarray, rank: np.ndarray, document: np.ndarray, seen: _Reduced
) -> tuple[np.ndarray, np.ndarray]:
    """Windows of common anchors as passages of their own, and the ranges that are known to be repeated.

    A range is a passage without text, with its end in place of the rank.
    """
    counts = found.windows[use]
    row = np.repeat(np.arange(len(use)), counts)
    at = found.starts[use][row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    text, window = found.rows[use][row], rolling(data, WINDOW)[at]
    start = at - offsets[text]
    repeated = rank[text] > seen.least(window, rank[text])
    a, b = _ranges(row, repeated)
    left = np.flatnonzero(~repeated)
    columns = (
        (window[left], document[text[a]]), (rank[text[left]], start[b] + WINDOW), (document[text[left]], document[text[a]]),
        (start[left], start[a]), (np.full(len(left), WINDOW), np.zeros(len(a), np.int64)))
    numbers = np.stack([np.concatenate([x.astype(np.uint64) for x in c]) for c in columns])
    return numbers, data[(at[left][:, None] + np.arange(WINDOW)).ravel()]


def _passages(is_repeated: Callable[[np.ndarray], np.ndarray], is_common: Callable[[np.ndarray], np.ndarray], buckets: int):
    """Passages around repeated anchors, dealt to buckets by anchor; each row packs those of one bucket."""

    def pack(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        numbers, data = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
        bucket = (words.mix(numbers[0]) % np.uint64(buckets)).astype(np.int64)
        ends = np.cumsum(numbers[4].astype(np.int64))
        order = np.argsort(bucket, kind="stable")
        rows, compress = [], zstandard.ZstdCompressor(level=5).compress
        for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            text = b"".join(data[e - n : e].tobytes() for e, n in zip(ends[at].tolist(), numbers[4][at].tolist(), strict=True))
            packed = compress(np.ascontiguousarray(numbers[:, at]).tobytes() + text)
            rows.append((int(bucket[at[0]]), len(at), packed))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["bucket", "n", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size, seen = [], 0, _Reduced()
        for piece in words.slices(batches, "text", _SLICE):
            data, offsets = _bytes(words.text_column(piece, "text"))
            found = anchored(data, offsets)
            use = np.flatnonzero(is_repeated(found.anchors & _ANCHOR_BITS))
            if not len(use):
                continue
            rank, document = (piece.column(name).to_numpy() for name in ("rank", "document"))
            common = is_common(found.anchors[use] & _ANCHOR_BITS)
            if common.any():
                waiting.append(_single_windows(data, found, use[common], offsets, rank, document, seen))
                size += waiting[-1][0].nbytes + len(waiting[-1][1])
                use = use[~common]
            rows, starts, lengths = found.rows[use], found.starts[use], found.windows[use] + WINDOW - 1
            ends = np.cumsum(lengths)
            at = np.arange(int(lengths.sum())) + np.repeat(starts - (ends - lengths), lengths)
            numbers = np.stack([x.astype(np.uint64) for x in (
                found.anchors[use], rank[rows], document[rows], starts - offsets[rows], lengths)])
            waiting.append((numbers, data[at]))
            size += len(at)
            if size > _CHUNK:
                yield pack(waiting)
                waiting, size = [], 0
        if waiting:
            yield pack(waiting)

    return run


def _compare(rank: np.ndarray, document: np.ndarray, start: np.ndarray, length: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    """Byte ranges of passages that a document of smaller rank has too."""
    counts = length - WINDOW + 1
    row = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    window = rolling(data, WINDOW)[(np.cumsum(length) - length)[row] + within]
    order = np.argsort(window)
    first = np.flatnonzero(np.concatenate([[True], window[order][1:] != window[order][:-1]]))
    least = np.minimum.reduceat(rank[row][order], first)
    repeated = np.zeros(len(row), bool)
    repeated[order] = rank[row][order] > np.repeat(least, np.diff(np.concatenate([first, [len(row)]])))
    begins, ends = _ranges(row, repeated)
    return pa.RecordBatch.from_pydict({
        "document": document[row[begins]], "begin": start[row[begins]] + within[begins],
        "end": start[row[ends]] + within[ends] + WINDOW})


def _covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated byte ranges of one bucket's passages; whole anchors are compared, a few at a time."""
    numbers, texts = [], []
    for batch in batches:
        for n, packed in zip(batch.column("n").to_pylist(), batch.column("packed").to_pylist(), strict=True):
            raw = zstandard.decompress(packed)
            numbers.append(np.frombuffer(raw, np.int64, 5 * n).reshape(5, n))
            texts.append(np.frombuffer(raw, np.uint8, offset=40 * n))
    numbers, data = np.concatenate(numbers, axis=1), np.concatenate(texts)
    del texts
    known = numbers[4] == 0
    if known.any():
        _, end, document, begin, _ = numbers[:, known]
        yield pa.RecordBatch.from_pydict({"document": document, "begin": begin, "end": end})
        numbers = numbers[:, ~known]
    if not numbers.shape[1]:
        return
    anchor, rank, document, start, length = numbers
    del numbers
    begin, order = np.cumsum(length) - length, np.argsort(anchor, kind="stable")
    # Cut after the last anchor of each chunk.
    chunk = np.cumsum(length[order]) // _CHUNK
    new = np.concatenate([[True], anchor[order][1:] != anchor[order][:-1]])
    chunk = chunk[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    for at in np.split(order, np.flatnonzero(np.diff(chunk)) + 1):
        ends = np.cumsum(length[at])
        own = data[np.arange(int(ends[-1])) + np.repeat(begin[at] - (ends - length[at]), length[at])]
        yield _compare(rank[at], document[at], start[at], length[at], own)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the ranges of each text."""
    for piece in words.slices(batches, "text"):
        columns: tuple[list, ...] = ([], [], [], [], [])
        for text, ranges in zip(words.text_column(piece, "text"), piece.column("ranges").to_pylist(), strict=True):
            data, kept, at, spans = text.as_buffer().to_pybytes(), [], 0, 0
            end = -1
            for r in sorted(ranges or (), key=lambda r: r["begin"]):
                if r["begin"] > end:
                    kept.append(data[at : r["begin"]])
                    spans += 1
                at = end = max(end, r["end"])
            rest = b"".join([*kept, data[at:]])
            values = len(data), len(data) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest.decode("utf-8", "ignore")
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", *RESULT])


def _without_later_copies(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents of at least ``WINDOW`` bytes whose whole text an earlier one has, and all others.

    Nothing of the former stays, so their texts need not meet any other.
    """
    texts = materialize(documents.select(
        "doc_id", "document", "rank", F.octet_length("text").cast("long").alias("n_bytes"), F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("digest")), "digests")
    first = texts.where(F.col("n_bytes") >= WINDOW).groupBy("digest").agg(
        F.min("rank").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copies = materialize(texts.join(first, "digest").where("rank > first").select("doc_id", "document", "n_bytes"), "copies")
    return copies, documents.where(~column_is_in(F.col("document"), copies.select("document"), texts.select("document")))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id`` (an integer) and what is left of every ``text``.

    Every byte goes that lies in a 50-byte string which also starts in a document
    with a smaller id. Returns ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` of the remaining bytes and ``kept_text`` (a
    character cut in half is left out). Null texts are empty; a null id counts as
    larger than any other; rows with equal ids take nothing from each other.
    """
    words.prepare_python(documents.sparkSession)
    documents = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("document"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    copies, documents = _without_later_copies(documents)
    repeated = materialize(
        repeated_fingerprints(documents.select("text"), _anchor_hashes), "anchors")
    look_up = may_be_in(repeated.select("fingerprint"))
    common = may_be_in(repeated.where(F.col("copies") > COMMON).select("fingerprint"))
    # Several buckets for each shuffle partition, so a bucket's size follows the cluster's own setting.
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (
        documents.mapInArrow(_passages(look_up, common, buckets), "bucket long, n long, packed binary")
        .groupBy("bucket").applyInArrow(_covered, "document long, begin long, end long")
        .groupBy("document").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))  # of one text
    )
    ranges = materialize(ranges, "ranges")
    # Texts without a repeated passage need no join.
    routed = documents.withColumn("routed", column_may_be_in(F.col("document"), ranges.select("document")))
    joined = routed.where("routed").join(ranges, "document", "left").select("doc_id", "text", "ranges")
    whole = routed.where("not routed").select("doc_id", "text", F.lit(None).cast(joined.schema["ranges"].dataType).alias("ranges"))
    rest = whole.unionByName(joined).mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    nothing = F.lit("")
    return rest.unionByName(copies.select(
        "doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"),
        F.sha2(nothing, 256).alias("kept_sha256"), nothing.alias("kept_text")))
