"""Structured Streaming ingest of queue envelopes into the six state tables.

``readStream`` of envelope files feeds ``foreachBatch``. A micro-batch stores its accepted messages
and its rejects beside the tables and leaves the tables alone, so what it writes grows with its
messages only. Readers apply the stored messages to the tables (``current_tables``); ``merge`` stores
that result as complete tables, from which later reads go on. Merging changes no row that a reader sees.

Messages apply in ``seq`` order, in whatever order and grouping their files arrive. A message that
comes before merged ones is applied at its place: the tables are then derived from the start again.

A replayed micro-batch rewrites its own version, so it neither loses nor doubles anything. A batch
counts once its messages are complete, a merge once its record is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tourlake import schemas, session
from tourlake.operators import normalize as N
from tourlake.plans import ingest as I
from tourlake.sources import versions as V

MESSAGES, REJECTS, MERGED = "_messages", "_rejects", "_merged"
MERGED_SCHEMA = T.StructType([T.StructField("batch", T.LongType()), T.StructField("max_seq", T.LongType())])


class LiveReport(NamedTuple):
    """A report that is computed anew after every micro-batch, and the tables it reads."""

    tables: tuple[str, ...]
    report: Callable[[dict[str, DataFrame]], DataFrame]


def _as_glob(spark: SparkSession, path: str) -> str:
    """A single file becomes a glob matching exactly that file (the file source lists folders or globs)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rsplit("/", 1)
        return f"{parent}/[{name[0]}]{name[1:]}"
    return path


def envelope_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope files as a stream with the declared envelope schema."""
    reader = spark.readStream.schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_glob(spark, path))


def _messages(spark: SparkSession, root: str, after: int | None = None, through: int | None = None) -> DataFrame:
    return V.read_all_versions(spark, root, MESSAGES, I.MESSAGE, after, through)


def _each_once(spark: SparkSession, root: str, after: int | None = None) -> DataFrame:
    """The messages of the batches above ``after``, each once.

    A batch has each message once. Those of several batches are compared here and stored, as every table reads them.
    """
    messages = _messages(spark, root, after)
    batches = [v for v in V.complete_versions(spark, root, MESSAGES) if after is None or v > after]
    return messages if len(batches) < 2 else session.materialize(messages.dropDuplicates(["seq"]), "pending-messages")


def _last_merge(spark: SparkSession, root: str):
    stored = V.read_version(spark, root, MERGED, MERGED_SCHEMA)
    return None if stored is None else stored.first()


def _pending(spark: SparkSession, root: str) -> tuple[int | None, DataFrame]:
    """The merge to go on from (None: the starting tables), and the messages to apply to it."""
    merged = _last_merge(spark, root)
    if merged is None:
        return None, _each_once(spark, root)
    new = _messages(spark, root, after=merged.batch)
    early = new.where(F.col("seq") <= merged.max_seq)
    if not early.isEmpty():
        known = _messages(spark, root, through=merged.batch).select("seq")
        if not early.join(known, "seq", "left_anti").isEmpty():
            return None, _each_once(spark, root)
    return merged.batch, _each_once(spark, root, merged.batch).where(F.col("seq") > merged.max_seq)


def current_tables(spark: SparkSession, root: str, start: dict[str, DataFrame],
                   names: Iterable[str] = tuple(schemas.TABLES)) -> dict[str, DataFrame]:
    """The named tables after all complete batches; ``start`` has them as they were before the stream."""
    names = list(names)
    merged, messages = _pending(spark, root)
    tables = {}
    for name in names:
        stored = None if merged is None else V.read_version(spark, root, name, schemas.TABLES[name], below=merged + 1)
        tables[name] = start[name].select(*schemas.column_names(name)) if stored is None else stored
    return I.apply_accepted(tables, messages.where(F.col("target").isin(names)))


def merge(spark: SparkSession, root: str, start: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Store the current tables as complete new versions and return them.

    Earlier versions stay, as readers may still use them.
    """
    newest, merged = V.latest_version(spark, root, MESSAGES), _last_merge(spark, root)
    if newest is not None and (merged is None or merged.batch < newest):
        with session.temporary_folders(spark):
            for name, table in current_tables(spark, root, start).items():
                V.write_version(table, root, name, newest)
        top = _messages(spark, root, through=newest).agg(F.coalesce(F.max("seq"), F.lit(-(2**63)))).first()[0]
        V.write_version(spark.createDataFrame([(newest, top)], MERGED_SCHEMA).coalesce(1), root, MERGED, newest)
    return current_tables(spark, root, start)


def make_batch_writer(
    spark: SparkSession,
    root: str,
    start: dict[str, DataFrame],
    live: dict[str, LiveReport] | None = None,
    merge_every: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that stores one micro-batch.

    Every ``merge_every`` batches the tables are merged. ``after_batch`` is called with the number of
    each batch once its results are complete.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with session.temporary_folders(spark):
            parsed = I.parse_batch(batch)
            V.write_version(N.reject_messages(parsed), root, REJECTS, batch_id)
            V.write_version(N.normalize_messages(parsed), root, MESSAGES, batch_id)
        if merge_every and (batch_id + 1) % merge_every == 0:
            merge(spark, root, start)
        for name, (tables, report) in (live or {}).items():
            with session.temporary_folders(spark):
                V.write_version(report(current_tables(spark, root, start, tables)), root, f"_live/{name}", batch_id)
        if after_batch:
            after_batch(batch_id)

    return write_batch


def start_ingest(
    spark: SparkSession,
    source: str,
    start: dict[str, DataFrame],
    root: str,
    checkpoint: str,
    live: dict[str, LiveReport] | None = None,
    merge_every: int | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the streaming ingest; ``root`` holds messages and tables, ``checkpoint`` the stream state."""
    session.work_dir(spark)
    stream = envelope_stream(spark, source, max_files_per_trigger)
    write_batch = make_batch_writer(spark, root, start, live, merge_every, after_batch)
    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_ingest(spark: SparkSession, source: str, start: dict[str, DataFrame], root: str, checkpoint: str,
               stop_after_batches: int | None = None, **kwargs) -> int:
    """Run the ingest until the source is drained, or stop it after some micro-batches.

    Returns the number of batches completed in this run.  Stopping may cut a
    micro-batch half-way; the next run replays it from the checkpoint.
    """
    done: set[int] = set()
    q = start_ingest(spark, source, start, root, checkpoint, after_batch=done.add, **kwargs)
    try:
        if stop_after_batches is None:
            q.awaitTermination()
        else:
            while q.isActive and len(done) < stop_after_batches:
                q.awaitTermination(0.2)
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()
    return len(done)


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected envelopes of all complete batches, each once."""
    newest = V.latest_version(spark, root, MESSAGES)
    stored = V.read_all_versions(spark, root, REJECTS, schemas.REJECTS, through=-1 if newest is None else newest)
    return stored.dropDuplicates(["seq"])


def live_result(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The newest refreshed result of a live report."""
    return V.read_version(spark, root, f"_live/{name}", None)
