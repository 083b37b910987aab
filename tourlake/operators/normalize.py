"""Envelopes to typed patches: routing, decoding, queue rules, key detection and rejects.

Everything here is a chain of projections over the envelope DataFrame, so it
runs unchanged on a micro-batch of a stream or on a whole backfill.  The only
shuffle is the removal of replayed envelopes, on ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake import schemas
from tourlake.functions import messages as M


def distinct_envelopes(envelopes: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per ``seq``: envelopes with equal ``seq`` are replayed copies of one message.

    The envelopes are hash-partitioned on ``seq`` into a fixed number of
    partitions (default ``spark.sql.shuffle.partitions``) so the CPU-heavy
    parsing that follows keeps its parallelism; the deduplication then runs
    inside each partition without a second shuffle.
    """
    spark = envelopes.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return envelopes.repartition(n, "seq").dropDuplicates(["seq"])


def keep_where(df: DataFrame, condition: F.Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` holds.

    Written as a generator (each row yields one row or none) rather than a
    filter: the optimizer pushes a filter below the projections that compute
    its columns, which would parse every envelope twice, once for the
    condition and once for the output.
    """
    kept = df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias("_keep"))
    return kept.drop("_keep")


def route_messages(envelopes: DataFrame) -> DataFrame:
    """Each envelope with the table its queue feeds (NULL for other queues)."""
    return envelopes.select("seq", "queue", M.route_expr("queue").alias("target"))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode, unwrap and reshape every envelope; keep all intermediate columns.

    Adds ``target``, ``text``, the unwrap columns ``_u_*``, ``fields`` (ordered
    fields of the object as sent), ``shaped`` (after the queue rules),
    ``clean`` (after dropping null fields), ``key_field`` (detected key as spelt
    in the message), ``reason`` (NULL when accepted), ``key_column`` (the
    table's spelling of the key), ``key_value`` and ``patch``.
    """
    df = envelopes.withColumn("target", M.route_expr("queue")).withColumn("text", M.decode_utf8(F.col("body")))
    df = M.unwrap_json(df, "text")
    df = df.withColumn(
        "fields",
        F.when(F.col("_u_kind") == "object", M.ordered_fields("_u_text", "_u_value")),
    )
    df = df.withColumn("shaped", F.expr(M.queue_rules_sql("fields")))
    df = df.withColumn("clean", F.expr(M.drop_null_fields_sql("shaped")))
    df = df.withColumn("key_field", F.expr(M.detect_key_sql("clean")))
    df = df.withColumn(
        "reason",
        F.expr(
            "CASE WHEN target IS NULL THEN 'unknown_queue' "
            "WHEN text IS NULL THEN 'invalid_utf8' "
            "WHEN _u_layers = 0 THEN 'malformed_json' "
            "WHEN _u_kind != 'object' THEN 'not_an_object' "
            f"ELSE {M.reason_after_rules_sql('clean', 'target')} END"
        ),
    )
    accepted = F.col("reason").isNull()
    df = df.withColumn(
        "key_column",
        F.when(accepted, F.expr(M.column_name_sql("target", "key_field"))),
    ).withColumn(
        "key_value",
        F.expr(M.integer_field_sql(M.key_field_sql("clean", "key_field"))),
    ).withColumn(
        "patch",
        F.when(accepted, F.expr(M.patch_sql("clean", "target"))),
    )
    return df


def reject_messages(parsed: DataFrame) -> DataFrame:
    """Envelopes that cannot be applied, with the first reason that applies."""
    return keep_where(parsed, F.col("reason").isNotNull()).select("seq", "queue", "body", "reason")


def normalize_messages(parsed: DataFrame) -> DataFrame:
    """Accepted messages as patches: table, key column (table spelling) and column -> value text."""
    return keep_where(parsed, F.col("reason").isNull()).select("seq", "target", "key_column", "patch")


def typed_patches(accepted: DataFrame, table: str) -> DataFrame:
    """Patches of one table as typed columns; NULL means the column was not sent.

    Output columns: ``seq``, ``key_column`` and the table's columns.
    """
    st = schemas.TABLES[table]
    cols = [F.col("patch")[f.name].cast(f.dataType).alias(f.name) for f in st.fields]
    return accepted.filter(F.col("target") == table).select("seq", "key_column", *cols)


def project_to_schema(parsed: DataFrame, table: str) -> DataFrame:
    """Accepted messages of one table as typed columns by field name (``seq`` first)."""
    return typed_patches(normalize_messages(parsed), table).drop("key_column")


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected envelopes per queue and reason."""
    return reject_messages(parsed).groupBy("queue", "reason").agg(F.count(F.lit(1)).alias("total"))


def key_column_profile(parsed: DataFrame) -> DataFrame:
    """Accepted messages per queue and detected key field, spelt as in the message."""
    return (
        keep_where(parsed, F.col("reason").isNull())
        .groupBy("queue", F.col("key_field").alias("key_column"))
        .agg(F.count(F.lit(1)).alias("total"))
    )
