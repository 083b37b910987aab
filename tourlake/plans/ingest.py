"""Ingest jobs: envelopes applied to the six state tables, in batch.

Envelopes are deduplicated, parsed once and stored, then each table receives
its typed patches in seq order and rejects are set aside.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tourlake import schemas, session
from tourlake.operators import normalize as N
from tourlake.operators import upsert as U
from tourlake.sources import versions as V

#: An accepted message: its table, the column it is keyed on (null: none) and the values it sends.
MESSAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("target", T.StringType()),
    T.StructField("key_column", T.StringType()),
    T.StructField("patch", T.MapType(T.StringType(), T.StringType())),
])


def parse_batch(envelopes: DataFrame) -> DataFrame:
    """Deduplicated, parsed envelopes, materialised once for the seven consumers; only rejected ones keep their body."""
    parsed = N.parse_envelopes(N.distinct_envelopes(envelopes))
    body = F.when(F.col("reason").isNotNull(), F.col("body")).alias("body")
    kept = parsed.select("seq", "queue", body, "target", "reason", "key_column", "patch")
    return session.materialize(kept, "parsed-envelopes")


def apply_accepted(tables: dict[str, DataFrame], accepted: DataFrame,
                   declared_keys: dict[str, str | None] | None = None) -> dict[str, DataFrame]:
    """The tables after the accepted messages, in seq order; those without messages are returned as given.

    With ``declared_keys`` every table keys on its declared column instead of the detected one.
    """
    present = {r[0] for r in accepted.select("target").distinct().collect()}
    patches = {name: N.typed_patches(accepted, name) for name in tables if name in present}
    if declared_keys is not None:
        patches = {name: U.with_declared_key(part, declared_keys.get(name)) for name, part in patches.items()}
    return {**tables, **(U.apply_messages(tables, patches) if patches else {})}


def tables_as_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of all tables as (target, row): row is a JSON object of every column, nulls included."""
    parts = []
    for name, st in schemas.TABLES.items():
        df = tables[name].select(*st.fieldNames())
        parts.append(
            df.select(
                F.lit(name).alias("target"),
                F.to_json(F.struct(*st.fieldNames()), {"ignoreNullFields": "false"}).alias("row"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_state(root: str, tables: dict[str, DataFrame], rejects: DataFrame, version: int, changed: list[str]) -> None:
    """Write rejects and each changed table as complete versions ``version``."""
    V.write_version(rejects, root, "_rejects", version)
    for name in changed:
        V.write_version(tables[name], root, name, version)


def read_state(spark: SparkSession, root: str, start: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each table's newest complete version, or its starting table when no batch changed it."""
    out = {}
    for name, st in schemas.TABLES.items():
        stored = V.read_version(spark, root, name, st)
        out[name] = start[name].select(*st.fieldNames()) if stored is None else stored
    return out


def batch_ingest(spark: SparkSession, tables: dict[str, DataFrame], envelopes: DataFrame, root: str,
                 declared_keys: dict[str, str | None] | None = None) -> dict[str, DataFrame]:
    """Backfill: apply the whole envelope table in seq order, store what changed, and read the final tables back."""
    session.work_dir(spark)
    with session.temporary_folders(spark):
        parsed = parse_batch(envelopes)
        new = apply_accepted(tables, N.normalize_messages(parsed), declared_keys)
        write_state(root, new, N.reject_messages(parsed), 0, [n for n in new if new[n] is not tables[n]])
    return read_state(spark, root, tables)


def table_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows that a table holds more or fewer times than before, as (target, JSON row, copies).

    Applying all of them to the tables before, in any order, gives the tables after. Rows are counted
    where they are read, so a row with many copies is shuffled as one.
    """
    parts = []
    for name in after:
        if after[name] is before[name]:
            continue
        columns = schemas.column_names(name)
        both = after[name].select(*columns, F.lit(1).alias("_n")).unionByName(before[name].select(*columns, F.lit(-1).alias("_n")))
        changed = both.groupBy(*columns).agg(F.sum("_n").alias("copies")).where("copies <> 0")
        parts.append(changed.select(
            F.lit(name).alias("target"), F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("row"), "copies"))
    return reduce(DataFrame.unionByName, parts) if parts else tables_as_rows(before).limit(0).withColumn("copies", F.lit(0).cast("long"))


def tourist_profiles(tourists: DataFrame, patches: DataFrame) -> DataFrame:
    """One profile for each tourist, merged from stored rows and newly sent ones.

    Each attribute is the last one sent; if none was sent, the commonest stored one, ties to the first
    in code point order. ``merged`` counts the tourist's rows and messages.
    """
    attributes = [c for c in schemas.column_names("tourists") if c != "idTurista"]
    sent = patches.where("idTurista is not null").groupBy("idTurista").agg(
        F.count(F.lit(1)).alias("_sent"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_last_{c}") for c in attributes])
    # Equal rows are counted first, so a tourist with many copies of a profile is a few rows.
    rows = tourists.where("idTurista is not null").groupBy("idTurista", *attributes).agg(F.count(F.lit(1)).alias("_rows"))
    values = rows.select("idTurista", "_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in attributes])).alias("_v"))
    counted = values.groupBy("idTurista", "_v.field", "_v.value").agg(F.sum("_rows").alias("_rows"))
    stored = counted.groupBy("idTurista").agg(
        F.sum(F.when(F.col("field") == attributes[0], F.col("_rows"))).alias("_stored"),
        *[F.min_by("value", F.when((F.col("field") == c) & F.col("value").isNotNull(), F.struct(-F.col("_rows"), F.col("value")))).alias(
            f"_commonest_{c}") for c in attributes])
    both = stored.join(sent, "idTurista", "full")
    return both.select(
        "idTurista", *[F.coalesce(f"_last_{c}", f"_commonest_{c}").alias(c) for c in attributes],
        (F.coalesce("_stored", F.lit(0)) + F.coalesce("_sent", F.lit(0))).alias("merged"))
