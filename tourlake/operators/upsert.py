"""Ordered partial upserts of typed patches into a current-state table.

Patches come from ``normalize.typed_patches``: ``seq``, ``key_column`` and the
table's columns, where NULL means "not sent".  A keyed message sets the
columns it sends, except its key column, on every row whose key column holds
its key value; with no such row it inserts one.  A keyless message appends a
row.  Messages apply in ``seq`` order, and the result equals applying them one
at a time.

With one key column per batch (a declared key, or producers with a stable
field order) the whole batch is one fold and one join.  When the key column
varies, all rows that share their key values are followed at once (see ``reach``).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake import schemas, session
from tourlake.operators import reach


def fold_patches(patches: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key value, the last non-null value of each other column in seq order.

    Rows with NULL in every column but the key fold to a key-only patch.
    The aggregation is partial (map-side) before the shuffle on the key, so a
    hot key costs one combined row per input partition.
    """
    aggs = [
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
        for c in columns
        if c != key
    ]
    return patches.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def partial_update(table: DataFrame, folded: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Overwrite the folded columns on every table row whose key matches; NULL keys never match.

    The folded side has one row per key of the batch. Stored first, its size is
    known, and Spark sends a small one to the table instead of shuffling both.
    """
    f = folded.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_p_{c}") for c in columns if c != key])
    joined = table.join(f, table[key] == f["_k"], "left")
    return joined.select(
        *[
            (F.col(c) if c == key else F.coalesce(F.col(f"_p_{c}"), table[c])).alias(c)
            for c in columns
        ]
    )


def insert_missing(table: DataFrame, folded: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Folded patches whose key value is held by no table row, as new rows.

    The keys the table already holds are found by a semi-join of its distinct
    keys, so a key on many rows is one row there. Spark applies a small batch's
    keys before it looks for distinct ones, so only batch sized data is
    shuffled; the anti-join then runs between two small sides.
    """
    keys = folded.select(F.col(key).alias("_k"))
    existing = table.select(F.col(key).alias("_e")).distinct().join(keys, F.col("_e") == F.col("_k"), "left_semi")
    return folded.join(existing, folded[key] == existing["_e"], "left_anti").select(*columns)


def ordered_upsert(table: DataFrame, patches: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Apply patches that all key on ``key``: fold, update matching rows, insert the rest."""
    folded = session.materialize(fold_patches(patches, key, columns), "folded-patches")
    if folded.count() > reach.FEW_KEYS:
        # Tasks then hold the folded patches of their keys instead of sorting the table's rows.
        folded = folded.hint("shuffle_hash")
    return partial_update(table, folded, key, columns).unionByName(insert_missing(table, folded, key, columns))


def match_existing(table: DataFrame, keyed: DataFrame, columns: list[str]) -> DataFrame:
    """For each keyed message, whether a table row holds its key value in its key column.

    Per key column, the table's distinct values are semi-joined with the messages' values,
    so a value on many rows is one row for the task that looks it up.
    """
    out = None
    for k in [c for c in columns if c.lower() in schemas.KEY_CANDIDATES]:
        part = keyed.filter(F.col("key_column") == k).select("seq", "key_column", F.col(k).alias("key_value"))
        wanted = part.select(F.col("key_value").alias("_w")).distinct()
        held = (
            table.select(F.col(k).alias("_v"))
            .distinct()
            .join(wanted, F.col("_v") == F.col("_w"), "left_semi")
            .withColumn("_m", F.lit(True))
        )
        part = part.join(held, part["key_value"] == held["_v"], "left").select(
            "seq", "key_column", "key_value", F.coalesce(F.col("_m"), F.lit(False)).alias("matched")
        )
        out = part if out is None else out.unionByName(part)
    return out


def append_keyless(table: DataFrame, patches: DataFrame, columns: list[str]) -> DataFrame:
    """Append one row per keyless message, keeping duplicates."""
    return table.unionByName(patches.filter(F.col("key_column").isNull()).select(*columns))


def apply_messages(tables: dict[str, DataFrame], patches: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Apply all patches of some tables: keyed ones in seq order, keyless ones appended.

    A table whose messages all have the same key column needs one fold and one join. The others are
    settled together (see ``reach``).
    """
    keyed = [p.where(F.col("key_column").isNotNull()).select(F.lit(name).alias("target"), "key_column") for name, p in patches.items()]
    used: dict[str, dict[str, int]] = {}
    for target, key, count in reduce(DataFrame.unionByName, keyed).groupBy("target", "key_column").count().collect():
        used.setdefault(target, {})[key] = count
    out = {name: tables[name].select(*schemas.column_names(name)) for name in patches}
    changing = {name: counts for name, counts in used.items() if len(counts) > 1}
    for name in used.keys() - changing.keys():
        out[name] = ordered_upsert(out[name], patches[name], *used[name], schemas.column_names(name))
    if changing:
        out |= reach.apply_changing_keys({name: out[name] for name in changing}, {name: patches[name] for name in changing},
                                         sum(sum(counts.values()) for counts in changing.values()))
    return {name: append_keyless(table, patches[name], schemas.column_names(name)) for name, table in out.items()}


def with_declared_key(patches: DataFrame, key: str | None) -> DataFrame:
    """Key every patch on the table's declared key; patches without it (or tables without one) append."""
    if key is None:
        return patches.withColumn("key_column", F.lit(None).cast("string"))
    return patches.withColumn("key_column", F.when(F.col(key).isNotNull(), F.lit(key)))


def upsert_runs(keyed: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Cut each target's keyed messages, in seq order, into maximal runs of one key column.

    A segmented scan: messages are bucketed by seq range, runs are numbered
    inside each bucket with a window, and a small per-bucket summary carries
    run counts and the last key column across bucket edges.
    Input columns: ``target``, ``seq``, ``key_column`` (lower-cased here).
    """
    from pyspark.sql import Window

    df = keyed.select("target", "seq", F.lower("key_column").alias("key_column"))
    stats = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return df.select(
            "target", F.lit(0).cast("bigint").alias("run"), "key_column",
            F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"), F.lit(0).cast("bigint").alias("messages"),
        ).limit(0)
    buckets = max(1, math.ceil(stats["n"] / rows_per_bucket))
    width = max(1, math.ceil((stats["hi"] - stats["lo"] + 1) / buckets))
    df = df.withColumn("_b", F.floor((F.col("seq") - F.lit(stats["lo"])) / F.lit(width)))
    w = Window.partitionBy("target", "_b").orderBy("seq")
    df = df.withColumn("_prev", F.lag("key_column").over(w))
    df = df.withColumn("_start", F.when(F.col("_prev").isNull() | (F.col("_prev") != F.col("key_column")), 1).otherwise(0))
    df = df.withColumn("_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = df.groupBy("target", "_b").agg(
        F.min_by("key_column", "seq").alias("_first"),
        F.max_by("key_column", "seq").alias("_last"),
        F.max("_local").alias("_n"),
    )
    ws = Window.partitionBy("target").orderBy("_b")
    summary = summary.withColumn(
        "_cont", F.when(F.lag("_last").over(ws) == F.col("_first"), 1).otherwise(0)
    ).withColumn(
        "_offset",
        F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
        - F.sum("_cont").over(ws.rowsBetween(Window.unboundedPreceding, 0)),
    ).select("target", "_b", "_offset")
    runs = df.join(summary, ["target", "_b"])
    runs = runs.withColumn("run", (F.col("_offset") + F.col("_local")).cast("bigint"))
    return runs.groupBy("target", "run").agg(
        F.first("key_column").alias("key_column"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("messages"),
    )
