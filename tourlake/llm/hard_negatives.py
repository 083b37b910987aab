"""Mine hard negatives: vectors of other labels that score nearly as high as an anchor's positives.

All vectors are placed in a tree whose split points come from a bounded sample. Leaves are dealt to
buckets of bounded size, a leaf with many equal vectors to several. An anchor goes only to buckets
with a leaf that its search can reach, and is compared exactly with the vectors there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm.vector_tree import VectorTree, products
from tourlake.llm.words import prepare_python
from tourlake.session import materialize

#: Vectors that the tree is built from at most; all vectors are indexed.
SAMPLE = 3000
#: Vectors in one bucket, and anchors compared with it at once, on average.
BUCKET_ROWS = 16_384
BLOCK_ANCHORS = 8_192
#: Vectors are multiplied by this and rounded down, so that scores are exact.
SCALE = 256

POSITIVES = 5
NEGATIVES = 5
#: A negative scores from this many hundredths of the positive's score up to all of it.
CLOSEST_PERCENT = 80

_CHUNK = 256  # anchors whose scores are held at once


def usable_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and the scaled ``vector``, without rows that lack a label or a finite number."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as zero."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, lengths = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    if (lengths == width).all():
        return flat.reshape(-1, width).astype(np.int64)
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


class _Index:
    """Placed vectors (``leaf`` and ``bucket`` beside their columns) and the tree with its ranges."""

    def __init__(self, vectors: DataFrame):
        spark = vectors.sparkSession
        self.width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
        if not self.width:
            return
        # The limit bounds what the driver gets.
        sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
        self.sample, self.sample_labels = _matrix(sample["vector"], self.width), sample["label"].to_numpy()
        self.sample_ids = sample["vec_id"].to_numpy()
        width, tree = self.width, VectorTree(self.sample)
        bare = spark.sparkContext.broadcast(tree)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    leaves, _ = bare.value.place(_matrix(batch.column("vector"), width))
                    yield batch.append_column("leaf", pa.array(leaves))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    _, ranges = bare.value.place(_matrix(batch.column("vector"), width))
                    rows = [(subtree, i, low, high, float(short), float(long))
                            for subtree, (lows, highs, short, long) in ranges.items()
                            for i, (low, high) in enumerate(zip(lows, highs, strict=True))]
                    names = ("subtree", "point", "low", "high", "short", "long")
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

        placed = materialize(vectors.mapInArrow(place, "vec_id long, label long, vector array<long>, leaf long"), "placed-vectors")
        ranges = placed.select("vector").mapInArrow(
            measure, "subtree long, point long, low double, high double, short double, long double")
        # One row for each subtree and split point; the sample bounds both.
        for r in ranges.groupBy("subtree", "point").agg(
                F.min("low"), F.max("high"), F.min("short"), F.max("long")).collect():
            tree.low[r[0], r[1]], tree.high[r[0], r[1]], tree.shortest[r[0]], tree.longest[r[0]] = r[2:]
        counts = np.zeros(tree.subtrees, np.int64)
        for leaf, count in placed.groupBy("leaf").count().collect():
            counts[leaf] = count
        ends = np.cumsum(counts)
        self.first = (ends - counts) // BUCKET_ROWS
        self.last = np.maximum(self.first, (ends - 1) // BUCKET_ROWS)
        spread = F.array(*[F.struct(F.lit(int(a)).alias("a"), F.lit(int(b - a + 1)).alias("n"))
                           for a, b in zip(self.first, self.last, strict=True)])
        leaf = F.get(spread, F.col("leaf").cast("int"))
        self.rows = placed.withColumn("bucket", leaf["a"] + F.pmod(F.xxhash64("vec_id"), leaf["n"]))
        self.tree = tree


def _search(index: _Index, anchors: DataFrame, limits, pick, schema: str) -> DataFrame:
    """Compare anchors with all vectors that ``limits`` lets them reach; ``pick`` chooses from the scores.

    ``limits(table)`` gives the least and most score that each anchor looks for.
    """
    spark, width = anchors.sparkSession, index.width
    shared = spark.sparkContext.broadcast((index.tree, index.first, index.last))
    blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, first, last = shared.value
        for batch in batches:
            if batch.num_rows:
                found = tree.reachable(_matrix(batch.column("vector"), width), *limits(batch))
                buckets = [sorted({b for leaf in np.flatnonzero(row).tolist() for b in range(first[leaf], last[leaf] + 1)})
                           for row in found]
                yield batch.append_column("buckets", pa.array(buckets, pa.list_(pa.int64())))

    def compare(near: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("leaf")
        vectors, leaves = _matrix(rows["vector"], width), rows["leaf"].to_numpy()
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(leaves)) + 1).tolist(), len(leaves)]
        out = []
        for begin in range(0, near.num_rows, _CHUNK) if len(leaves) else ():
            part = near.slice(begin, _CHUNK)
            own = _matrix(part["vector"], width)
            alive = shared.value[0].reachable(own, *limits(part))
            scores, seen = np.zeros((len(own), len(ids)), np.int64), np.zeros((len(own), len(ids)), bool)
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                hit = np.flatnonzero(alive[:, leaves[a]])
                if len(hit):
                    scores[hit, a:b] = products(own[hit], vectors[a:b])
                    seen[hit, a:b] = True
            seen &= part["vec_id"].to_numpy()[:, None] != ids
            for i, anchor in enumerate(part.drop_columns(["vector"]).to_pylist()):
                use = np.flatnonzero(seen[i])
                out += pick(anchor, scores[i, use], ids[use], labels[use])
        return pa.Table.from_pylist(out, schema=arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dealt = anchors.mapInArrow(deal, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema) + ", buckets array<long>")
    dealt = dealt.withColumn("bucket", F.explode("buckets")).drop("buckets").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    rows = index.rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    return dealt.groupBy("bucket", "block").cogroup(rows.groupBy("bucket", "block")).applyInArrow(compare, schema)


def _best(found: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its ``POSITIVES`` best other vectors of its label, the ``NEGATIVES`` hardest.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks the rows to search for.
    A score is the inner product of the scaled vectors, ties go to the smaller ``vec_id``. A negative has
    another label and scores between ``CLOSEST_PERCENT`` hundredths of the positive's score and that score.
    Rows without a label, a vector or a finite number in every component take no part; shorter vectors
    count as filled up with zeros. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    prepare_python(spark)
    usable = materialize(usable_vectors(vectors, scale), "usable-vectors")
    result = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    index = _Index(usable)
    if not index.width:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors = usable.where(is_anchor)
    known = spark.sparkContext.broadcast((index.sample, index.sample_labels, index.sample_ids))
    width = index.width

    def good_enough(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The sample already holds positives with the least score returned, so no lower one is needed."""
        sample, labels, ids = known.value
        scores = products(_matrix(batch.column("vector"), width), sample).astype(float)
        other = (batch.column("label").to_numpy()[:, None] != labels) | (batch.column("vec_id").to_numpy()[:, None] == ids)
        scores[other] = -np.inf
        if len(labels) < POSITIVES:
            return np.full(len(scores), -np.inf), np.full(len(scores), np.inf)
        return np.partition(scores, -POSITIVES, axis=1)[:, -POSITIVES], np.full(len(scores), np.inf)

    def best_positives(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[dict]:
        same = labels == anchor["label"]
        scores, ids = scores[same], ids[same]
        return [{"anchor_id": anchor["vec_id"], "positive_id": int(ids[k]), "positive_score": int(scores[k])}
                for k in np.lexsort((ids, -scores))[:POSITIVES]]

    positives = _search(index, anchors, good_enough, best_positives, "anchor_id long, positive_id long, positive_score long")
    positives = _best(positives, ["anchor_id"], "positive_score", "positive_id", POSITIVES).drop("rank")
    targets = positives.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))  # a few each
    wanted = materialize(anchors.join(targets, "vec_id"), "anchors-with-positives")

    def near_positives(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
        scores = [[p["positive_score"] for p in row] for row in batch.column("positives").to_pylist()]
        return np.array([min(s) for s in scores]) * CLOSEST_PERCENT / 100, np.array([max(s) for s in scores], float)

    def hardest(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[dict]:
        other = labels != anchor["label"]
        scores, ids = scores[other], ids[other]
        order = np.lexsort((ids, -scores))
        falling, out = -scores[order], []
        for p in anchor["positives"]:
            score = p["positive_score"]
            begin = int(np.searchsorted(falling, -score))
            for k in order[begin : begin + NEGATIVES].tolist():
                if 100 * int(scores[k]) >= CLOSEST_PERCENT * score:
                    out.append({"anchor_id": anchor["vec_id"], **p, "negative_id": int(ids[k]), "negative_score": int(scores[k])})
        return out

    negatives = _search(index, wanted, near_positives, hardest,
                        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _best(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES).select(*result)
