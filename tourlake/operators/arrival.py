"""Arrival-order checks on envelopes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000


def late_envelopes(envelopes: DataFrame, threshold_seconds: int = 3600, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Envelopes published more than ``threshold_seconds`` before an envelope that arrived earlier.

    Arrival order (``seq``) decides which message wins an upsert, so a
    producer that publishes late silently overwrites newer data.  For each
    envelope the newest ``published_at`` among smaller ``seq`` values is a
    running maximum over the whole table; it is computed as a segmented scan:
    a window inside each seq bucket, plus a small per-bucket summary carried
    across bucket edges, so no single task holds the table.
    Output: seq, queue, published_at, newest_before and lag_seconds, the
    whole seconds of the exact lag.
    """
    df = envelopes.select("seq", "queue", "published_at")
    stats = df.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if not stats["n"]:
        return df.select(
            "seq", "queue", "published_at", F.col("published_at").alias("newest_before"),
            F.lit(0).cast("bigint").alias("lag_seconds"),
        ).limit(0)
    buckets = max(1, math.ceil(stats["n"] / rows_per_bucket))
    width = max(1, math.ceil((stats["hi"] - stats["lo"] + 1) / buckets))
    df = df.withColumn("_b", F.floor((F.col("seq") - F.lit(stats["lo"])) / F.lit(width)))
    w = Window.partitionBy("_b").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_local", F.max("published_at").over(w))
    summary = df.groupBy("_b").agg(F.max("published_at").alias("_bmax"))
    ws = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.max("_bmax").over(ws)).select("_b", "_before")
    # One summary row per bucket of ``rows_per_bucket`` envelopes: small at any scale.
    out = df.join(F.broadcast(summary) if buckets <= 1_000_000 else summary, "_b")
    newest = F.greatest(F.col("_local"), F.col("_before"))
    lag_micros = F.unix_micros(newest) - F.unix_micros(F.col("published_at"))
    late = out.select("seq", "queue", "published_at", newest.alias("newest_before"), lag_micros.alias("_lag"))
    return late.filter(F.col("_lag") > F.lit(threshold_seconds * 1_000_000)).select(
        "seq", "queue", "published_at", "newest_before",
        F.floor(F.col("_lag") / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
    )
