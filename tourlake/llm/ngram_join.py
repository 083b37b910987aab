"""Link documents whose sets of word n-grams are alike (Jaccard similarity), and group them.

MinHash signatures are cut into bands; documents that agree on a band meet.
Bands and rows are chosen for a wanted recall at the similarity threshold.
Only hashes are shuffled to find who meets whom; then the full n-gram sets of
those few documents are compared exactly. Documents with the same n-grams are
compared once, and large groups are cut into blocks whose pairs are counted
inside a task and never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.llm import words
from tourlake.llm.components import connected_components
from tourlake.llm.routing import column_may_be_in
from tourlake.session import materialize

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Hash functions of a signature, at most.
MAX_HASHES = 128
#: Sets and n-grams that one block of a group holds, about.
BLOCK_SETS, BLOCK_NGRAMS = 1000, 500_000
RESULT = ("class_id", "n_links")


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective bands that still find a pair at the threshold with the wanted chance."""
    best = None
    for rows in range(1, max_hashes + 1):
        chance = similarity**rows
        bands = 1 if chance >= recall else int(np.ceil(np.log(1 - recall) / np.log(1 - chance)))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{max_hashes} hash functions are too few for a recall of {recall} at {similarity}")
    return best


def ngram_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, repeats included, and where each text's begin.

    A text with fewer words than ``size`` has one n-gram, all of its words.
    """
    found = words.split_words(texts)
    hashed = words.hash_strings(found.vocabulary)[found.codes]
    within = words.inside(found.starts, size)
    grams, rows = words.window_hashes(hashed, size)[within], found.rows[: len(within)][within]
    short = np.flatnonzero((found.counts > 0) & (found.counts < size))
    if len(short):
        alone = [words.window_hashes(hashed[a:b], b - a)[0] for a, b in zip(
            found.starts[short].tolist(), found.starts[short + 1].tolist(), strict=True)]
        rows = np.concatenate([rows, short])
        order = np.argsort(rows, kind="stable")
        grams, rows = np.concatenate([grams, np.array(alone, np.uint64)])[order], rows[order]
    return grams, np.searchsorted(rows, np.arange(len(texts) + 1))


def _keys(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One key for each text with n-grams: equal for equal n-grams in any order."""
    return np.add.reduceat(words.mix(grams), starts).astype(np.int64)


def _signatures(documents: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``set_key`` (null without words) and ``bands``, the hash of each band."""
    draw = np.random.default_rng(5)
    factors = draw.integers(0, 1 << 32, bands * rows, np.uint32) | np.uint32(1)
    offsets = draw.integers(0, 1 << 32, bands * rows, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.slices(batches, "text"):
            grams, starts = ngram_hashes(words.text_column(piece, "text"), size)
            filled = np.flatnonzero(np.diff(starts))
            keys, hashed = np.full(piece.num_rows, None, object), [None] * piece.num_rows
            if len(filled):
                at = starts[filled]
                keys[filled] = _keys(grams, at)
                low, state = (grams >> np.uint64(32)).astype(np.uint32), np.zeros((len(filled), bands), np.uint64)
                for k in range(bands * rows):
                    least = np.minimum.reduceat((low ^ offsets[k]) * factors[k], at)
                    state[:, k // rows] = words.mix(state[:, k // rows] * np.uint64(31) + least + np.uint64(k))
                for row, values in zip(filled, state.astype(np.int64), strict=True):
                    hashed[row] = values
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(keys, pa.int64()), pa.array(hashed, pa.list_(pa.int64()))],
                ["doc_id", "set_key", "bands"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, set_key long, bands array<long>")


def _sets(documents: DataFrame, size: int) -> DataFrame:
    """The distinct n-grams of each text: ``set_key``, ``grams``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in words.slices(batches, "text"):
            grams, starts = ngram_hashes(words.text_column(piece, "text"), size)
            filled = np.flatnonzero(np.diff(starts))
            if len(filled):
                own = [np.unique(grams[a:b]).tobytes() for a, b in zip(starts[filled], starts[filled + 1], strict=True)]
                yield pa.RecordBatch.from_pydict({"set_key": _keys(grams, starts[filled]), "grams": own})

    return documents.select("text").mapInArrow(run, "set_key long, grams binary")


def _common(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int, m: int) -> np.ndarray:
    """Number of shared n-grams of each pair of sets; ``a`` and ``b`` are (set, n-gram) entries of n and m sets."""
    both, at = np.unique(np.concatenate([a[1], b[1]]), return_inverse=True)
    left, right = at[: len(a[1])], at[len(a[1]) :]
    shared = np.bincount(left, minlength=len(both)).astype(bool) & np.bincount(right, minlength=len(both)).astype(bool)
    place = np.cumsum(shared) - 1
    total, step = np.zeros((n, m), np.float32), 4096
    parts = []
    for rows, columns in ((a[0], left), (b[0], right)):
        use = shared[columns]
        columns, rows = place[columns[use]], rows[use]
        order = np.argsort(columns, kind="stable")
        parts.append((rows[order], columns[order]))
    for begin in range(0, int(shared.sum()), step):  # a strip of n-grams at a time
        dense = []
        for (rows, columns), count in zip(parts, (n, m), strict=True):
            i, j = np.searchsorted(columns, (begin, begin + step))
            block = np.zeros((count, step), np.float32)
            block[rows[i:j], columns[i:j] - begin] = 1
            dense.append(block)
        total += dense[0] @ dense[1].T
    return total


def _links(similarity: float):
    """Compare the sets of one block, or of two, and return each set's links and the smallest set it hangs together with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        keys, first = np.unique(table["set_key"].to_numpy(), return_index=True)
        table = table.take(first)
        side = (table["block"].to_numpy() != table["one"].to_numpy()).astype(int)
        copies = table["copies"].to_numpy()
        grams = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        sizes = np.array([len(g) for g in grams])
        members = [np.flatnonzero(side == s) for s in (0, 1)]
        single = table["one"][0].as_py() == table["two"][0].as_py()
        if single:
            members[1] = members[0]
        if min(map(len, members)) == 0:
            return
        entries = [(np.repeat(np.arange(len(m)), sizes[m]), np.concatenate([grams[i] for i in m])) for m in members]
        common = _common(*entries, *map(len, members))
        union = sizes[members[0]][:, None] + sizes[members[1]][None, :] - common
        linked = common >= similarity * union - 1e-6 * union
        if single:
            np.fill_diagonal(linked, False)
        links = np.zeros(len(keys), np.int64)
        links[members[0]] += linked @ copies[members[1]]
        if not single:
            links[members[1]] += linked.T @ copies[members[0]]
        label = np.arange(len(keys))
        one, two = members[0][linked.nonzero()[0]], members[1][linked.nonzero()[1]]
        while True:
            least = label.copy()
            np.minimum.at(least, one, label[two])
            np.minimum.at(least, two, label[one])
            least = least[least]
            if (least == label).all():
                break
            label = least
        some = links > 0
        yield pa.RecordBatch.from_pydict({"set_key": keys[some], "links": links[some], "hub": keys[label[some]]})

    return run


def link_documents(
    documents: DataFrame, size: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document (``doc_id``, ``text``).

    Two documents are linked if their sets of ``size``-word n-grams have at least
    the given Jaccard similarity. ``n_links`` counts a document's links, copies
    included; ``class_id`` is the smallest doc_id that it hangs together with
    through links. Documents without words have no links and are their own class.
    """
    words.prepare_python(documents.sparkSession)
    bands, rows = choose_bands(similarity, recall)
    signed = materialize(_signatures(documents, size, bands, rows), "signatures")
    sets = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands"))
    sets = materialize(sets, "ngram-sets")

    # Sets that agree on a band meet at the smallest of them.
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    meeting = banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = connected_components(banded.join(meeting, "band").select("set_key", "hub"))
    met = materialize(met.toDF("set_key", "cluster").join(sets.drop("bands"), "set_key"), "met")

    # The texts of those sets alone are read again; each set goes to every pair of blocks that its own is in.
    chosen = documents.where(column_may_be_in(F.xxhash64("doc_id"), met.select(F.xxhash64("first_id"))))
    full = materialize(_sets(chosen, size).join(met.select("set_key", "cluster", "copies"), "set_key"), "full-sets")
    blocks = full.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / BLOCK_SETS, F.sum(F.length("grams")) / (8 * BLOCK_NGRAMS))).cast("int").alias("blocks"))
    blocks = materialize(blocks, "blocks")
    placed = full.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("set_key"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "cluster", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block",
        "set_key", "copies", "grams")
    # One key for all three: sets that are already dealt by cluster would otherwise stay in one task.
    links = materialize(placed.groupBy(F.struct("cluster", "one", "two").alias("pair")).applyInArrow(
        _links(similarity), "set_key long, links long, hub long"), "links")

    groups = connected_components(links.select("set_key", "hub")).toDF("set_key", "component")
    linked = sets.select("set_key", "first_id", "copies").join(
        links.groupBy("set_key").agg(F.sum("links").alias("links")), "set_key", "left").join(groups, "set_key", "left")
    linked = linked.withColumn("component", F.coalesce("component", "set_key"))
    classes = linked.groupBy("component").agg(F.min("first_id").alias("class_id"))
    linked = linked.join(classes, "component").where("copies > 1 or links > 0").select(
        "set_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.select("doc_id", "set_key").join(linked, "set_key", "left").select(
        "doc_id", F.when(F.col("n_links").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest id (of equal ids, the one with the smallest text hash)."""
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    linked = link_documents(documents.select(key.alias("doc_id"), "text"))
    # Only these and few others are matched by a join; the rest stay without one.
    dropped = materialize(
        linked.where(F.struct("doc_id") != F.struct(F.col("class_id").alias("doc_id")))
        .select(F.xxhash64("doc_id").alias("__key")).distinct(), "near-duplicates")
    marked = documents.withColumn("__key", F.xxhash64(key))
    routed = marked.withColumn("__routed", column_may_be_in(F.col("__key"), dropped))
    kept = routed.where(~F.col("__routed")).unionByName(routed.where("__routed").join(dropped, "__key", "left_anti"))
    return kept.select(*documents.columns)
