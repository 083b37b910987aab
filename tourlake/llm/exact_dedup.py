"""Exact duplicates: equal texts after lower-casing A to Z.

Only fingerprints travel for texts that occur once. Each partition builds
counting quotient filters of its fingerprints, one for each range of the
fingerprint space; filters of a range merge without loss. Texts whose
fingerprint counts above one are then compared byte by byte, as keys of an
aggregation that first combines the copies within each partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tourlake.llm import words
from tourlake.llm.quotient_filter import ROW, QuotientFilter, merge
from tourlake.llm.routing import column_may_be_in
from tourlake.session import materialize

RESULT = ("keep_id", "group_size", "kept", "text_sha256")


def normalized(text: Column | str) -> Column:
    """The form in which texts are compared; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _first_column(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield batch.column(0).to_numpy()


def repeated_fingerprints(
    rows: DataFrame, read: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]] = _first_column
) -> DataFrame:
    """Fingerprints (64-bit integers) that occur more than once, with their counts.

    ``read`` gets them from the rows of a partition; by default they are the only column.
    """
    words.prepare_python(rows.sparkSession)
    # As many ranges as shuffle partitions, so a range's size follows the cluster's own setting.
    range_bits = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length()
    shift = np.uint64(64 - range_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [v.astype(np.uint64) for v in read(batches)]
        values = np.sort(np.concatenate([np.zeros(0, np.uint64), *values]))
        ranges = (values >> shift).astype(np.int64)
        cuts = np.flatnonzero(np.diff(ranges)) + 1
        parts = [p for p in np.split(values, cuts) if len(p)]
        rows = [{"range": int(p[0] >> shift), **QuotientFilter.of(p).row()} for p in parts]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_arrow_schema)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = merge([])
        for batch in batches:  # a few filters at a time, each dropped once merged
            whole = merge([whole, *map(QuotientFilter.from_row, batch.to_pylist())])
        many = whole.counts > 1
        yield pa.RecordBatch.from_pydict(
            {"fingerprint": whole.fingerprints()[many].astype(np.int64), "copies": whole.counts[many]})

    filters = rows.mapInArrow(build, f"range long, {ROW}")
    return filters.groupBy("range").applyInArrow(combine, "fingerprint long, copies long")


_arrow_schema = pa.schema([
    ("range", pa.int64()), ("quotient_bits", pa.int32()), ("occupied", pa.binary()), ("run_ends", pa.binary()),
    ("remainders", pa.binary()), ("counts", pa.binary()), ("length", pa.int64())])


def mark_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All rows with their group of equal texts.

    Adds ``keep_id`` (largest id of the group), ``group_size``, ``kept`` (true
    for one row of each group, with that id) and ``text_sha256`` (of the
    normalised text); input columns of these names are replaced. Null texts are
    equal to empty ones. Of several rows with the same text and id one is kept.
    """
    documents = documents.drop(*RESULT)
    mark = F.xxhash64(normalized(text))
    repeated = materialize(repeated_fingerprints(documents.select(mark.alias("fingerprint"))), "repeated")
    routed = documents.withColumn("__routed", column_may_be_in(mark, repeated.select("fingerprint")))
    digest = F.sha2(normalized(text), 256)
    groups = (
        routed.where("__routed").groupBy(normalized(text).alias("__text"))
        .agg(F.max(doc_id).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("__text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    single = routed.where(~F.col("__routed")).drop("__routed").select(
        "*", F.col(doc_id).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"),
        digest.alias("text_sha256"))
    # Rows with the same text and id are few, even where many rows share a text.
    # One key for both columns: a window over them would keep a common text's rows together from the join on.
    same = Window.partitionBy(F.sha2(F.concat_ws(":", "text_sha256", doc_id), 256)).orderBy(F.lit(0))
    grouped = (
        routed.where("__routed").drop("__routed").withColumn("text_sha256", digest)
        .join(groups, "text_sha256")
        .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("keep_id")) & (F.row_number().over(same) == 1))
    )
    return single.unionByName(grouped)
