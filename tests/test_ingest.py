import collections
import json
import os
import time

import duckdb
import fixtures
import pytest
from conftest import data_dir

from tourlake import schemas, session
from tourlake.plans import ingest as I
from tourlake.sources import tables as S
from tourlake.sources import versions as V
from tourlake.streaming import ingest as SI


def spark_rows(df):
    return collections.Counter(
        (r.target, json.dumps(json.loads(r.row), ensure_ascii=False)) for r in df.collect()
    )


def stage(spark, folder, target, pieces):
    """Write the envelope table as several files in seq order, replaying a few envelopes in a later file."""
    from pyspark.sql import functions as F

    env = S.read_envelopes(spark, folder)
    lo, hi = env.agg(F.min("seq"), F.max("seq")).first()
    width = (hi - lo) // pieces + 1
    for i in range(pieces):
        part = env.filter((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
        if i > 0:
            part = part.unionByName(env.filter(F.col("seq") < lo + i * width).limit(5))
        part.coalesce(1).write.mode("append").parquet(target)
        time.sleep(1.1)


def service_message(seq, key, estado):
    """An envelope made up for the tests that sets one service's estado."""
    return (seq, "queue_services", None, bytearray(json.dumps({"id": key, "estado": estado}).encode()))


@pytest.mark.parametrize("merge_every", [None, 1, 2])
def test_late_message_is_applied_at_its_place(spark, merge_every):
    root = session.new_folder(spark, "state")
    start = fixtures.tables(spark)
    write = SI.make_batch_writer(spark, root, start, merge_every=merge_every)
    for batch, message in enumerate([(10, 101, 5), (30, 101, 7), (20, 101, 6), (20, 101, 6), (40, 102, 8)]):
        write(spark.createDataFrame([service_message(*message)], schemas.ENVELOPE), batch)
    for tables in (SI.current_tables(spark, root, start), SI.merge(spark, root, start)):
        estado = {r.id: r.estado for r in tables["services"].collect()}
        assert estado == {101: 7, 102: 8, 103: None, 104: 1, 105: 1, 106: 2}


def test_a_batch_stores_its_messages_and_leaves_the_tables(spark):
    root = session.new_folder(spark, "state")
    start = fixtures.tables(spark)
    write = SI.make_batch_writer(spark, root, start)
    write(spark.createDataFrame([service_message(1, 101, 5)], schemas.ENVELOPE), 0)
    SI.merge(spark, root, start)
    write(spark.createDataFrame([service_message(2, 102, 6)], schemas.ENVELOPE), 1)
    assert V.complete_versions(spark, root, SI.MESSAGES) == [0, 1]
    assert V.complete_versions(spark, root, "services") == [0]


def test_replayed_batch_rewrites_its_version(spark):
    folder = data_dir("sf0.001")
    root = session.new_folder(spark, "state")
    start = S.read_tables(spark, folder)
    writer = SI.make_batch_writer(spark, root, start)
    env = S.read_envelopes(spark, folder)
    writer(env, 0)
    once = spark_rows(I.tables_as_rows(SI.current_tables(spark, root, start)))
    writer(env, 0)
    assert spark_rows(I.tables_as_rows(SI.current_tables(spark, root, start))) == once
    assert V.complete_versions(spark, root, "_rejects") == [0]
    writer(env, 1)
    assert spark_rows(I.tables_as_rows(SI.current_tables(spark, root, start))) == once


def test_versions_ignore_incomplete_folders(spark):
    root = session.new_folder(spark, "versions")
    df = spark.createDataFrame([(1,)], "a long")
    V.write_version(df, root, "t", 0)
    V.write_version(df.union(df), root, "t", 1)
    os.remove(V.version_path(root, "t", 1).replace("file:", "") + "/_SUCCESS")
    assert V.latest_version(spark, root, "t") == 0


def test_messages_of_several_batches_are_compared_once(spark):
    root = session.new_folder(spark, "state")

    def store(batch, *seqs):
        rows = [(seq, "searches", None, {"intereses": "spa"}) for seq in seqs]
        V.write_version(spark.createDataFrame(rows, I.MESSAGE), root, SI.MESSAGES, batch)
        pending = SI._pending(spark, root)[1]
        assert "Aggregate" not in pending._jdf.queryExecution().optimizedPlan().toString()
        return sorted(r.seq for r in pending.collect())

    assert store(0, 1, 2) == [1, 2]
    assert store(1, 2, 3) == [1, 2, 3]


def test_only_rejected_envelopes_are_stored_with_their_body(spark):
    envelopes = spark.createDataFrame(
        [(1, "queue_services", None, bytearray(b'{"serviceid": 1}')), (2, "queue_services", None, bytearray(b"{"))], schemas.ENVELOPE)
    stored = {r.seq: r.body for r in I.parse_batch(envelopes).collect()}
    assert stored == {1: None, 2: b"{"}
