import collections

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tourlake import schemas
from tourlake.operators import reach
from tourlake.operators import upsert as U

COLS = schemas.column_names("bookings")


def patches(spark, msgs):
    """msgs: (seq, key_column or None, {column: value})."""
    rows = [(seq, key) + tuple(p.get(c) for c in COLS) for seq, key, p in msgs]
    schema = "seq long, key_column string, id long, _idServicio long, _idTurista long, estado string"
    return spark.createDataFrame(rows, schema)


def table(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in COLS) for r in rows], schemas.BOOKINGS)


def apply(spark, rows, msgs):
    out = U.apply_messages({"bookings": table(spark, rows)}, {"bookings": patches(spark, msgs)})["bookings"]
    return collections.Counter(tuple(r) for r in out.collect())


CASES = {
    "insert_key_only": ([], [(1, "id", {"id": 1})]),
    "null_never_clears": ([{"id": 1, "_idServicio": 5, "estado": "x"}], [(1, "id", {"id": 1, "estado": "z"})]),
    "fields_sent_earlier_survive": ([], [(1, "id", {"id": 1, "_idServicio": 3}), (2, "id", {"id": 1, "estado": "y"}),
                                         (3, "id", {"id": 1, "estado": "z"})]),
    "key_only_changes_nothing": ([{"id": 1, "estado": "x"}], [(1, "id", {"id": 1})]),
    "foreign_key_updates_all_rows": ([{"id": 1, "_idTurista": 7, "estado": "a"}, {"id": 2, "_idTurista": 7, "estado": "b"}],
                                     [(1, "_idTurista", {"_idTurista": 7, "estado": "z"})]),
    "keyless_append_twice": ([], [(1, None, {"estado": "a"}), (2, None, {"estado": "a"})]),
    "later_message_wins": ([], [(1, "_idTurista", {"_idTurista": 4, "_idServicio": 1}),
                                (2, "_idTurista", {"_idTurista": 4, "_idServicio": 2})]),
    "key_column_changes_between_messages": (
        [{"id": 1, "_idServicio": 7}],
        [(1, "id", {"id": 1, "_idServicio": 8}), (2, "_idServicio", {"_idServicio": 8, "estado": "x"}),
         (3, "id", {"id": 1, "_idServicio": 9})],
    ),
    "null_and_repeated_keys_survive": ([{"id": None, "estado": "a"}, {"id": 3}, {"id": 3}],
                                       [(1, "id", {"id": 3, "estado": "b"}), (2, "_idServicio", {"_idServicio": 1})]),
}


def test_key_column_change_case_result(spark):
    rows, msgs = CASES["key_column_changes_between_messages"]
    assert apply(spark, rows, msgs) == collections.Counter([(1, 9, None, "x")])


def test_fold_keeps_last_non_null(spark):
    folded = U.fold_patches(patches(spark, [(1, "id", {"id": 1, "estado": "a", "_idTurista": 5}),
                                            (2, "id", {"id": 1, "estado": "b"})]), "id", COLS).collect()
    assert [tuple(r) for r in folded] == [(1, None, 5, "b")]


KEYS = st.sampled_from(["id", "_idServicio", "_idTurista"])
VALUE = st.integers(min_value=1, max_value=3)
MESSAGE = st.tuples(KEYS, st.fixed_dictionaries({}, optional={
    "id": VALUE, "_idServicio": VALUE, "_idTurista": VALUE, "estado": st.sampled_from(["a", "b"])}))
ROW = st.fixed_dictionaries({"id": st.one_of(st.none(), VALUE), "_idServicio": VALUE, "_idTurista": VALUE,
                             "estado": st.sampled_from(["x", None])})


def test_upsert_runs(spark):
    keyed = spark.createDataFrame(
        [("bookings", 1, "id"), ("bookings", 2, "ID"), ("bookings", 5, "_idTurista"), ("bookings", 9, "id"),
         ("services", 3, "serviceid")],
        "target string, seq long, key_column string",
    )
    got = sorted(tuple(r) for r in U.upsert_runs(keyed, rows_per_bucket=2).collect())
    assert got == [("bookings", 1, "id", 1, 2, 2), ("bookings", 2, "_idturista", 5, 5, 1),
                   ("bookings", 3, "id", 9, 9, 1), ("services", 1, "serviceid", 3, 3, 1)]


def test_neighbouring_large_ids_stay_apart(spark):
    big = 2**53
    schema = schemas.TABLES["services"]
    rows = [(big, None, "a", 1, 1), (big + 1, 5, "b", None, 1), (None, big + 3, "c", 1, None)]
    messages = [  # seq, key column, then the columns that are sent
        (1, "id", big + 1, None, "changed", None, None),
        (2, "serviceid", None, big + 3, "also", None, None),
        (3, "id", big + 2, None, "new", None, None),
    ]
    keyed = spark.createDataFrame(messages, "seq long, key_column string, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in schema.fields))
    got = U.apply_messages({"services": spark.createDataFrame(rows, schema)}, {"services": keyed})["services"].collect()
    assert {tuple(r) for r in got} == {
        (big, None, "a", 1, 1), (big + 1, 5, "changed", None, 1), (None, big + 3, "also", 1, None),
        (big + 2, None, "new", None, None)}
    assert len(got) == 4


def test_match_existing_looks_up_distinct_values(spark):
    rows = [{"id": i, "_idServicio": 1} for i in range(50)]
    keyed = patches(spark, [(1, "_idServicio", {"_idServicio": 1}), (2, "id", {"id": 7}), (3, "id", {"id": 99})])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many messages
    try:
        found = U.match_existing(table(spark, rows), keyed, COLS)
        plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
        assert {tuple(r) for r in found.collect()} == {(1, "_idServicio", 1, True), (2, "id", 7, True), (3, "id", 99, False)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    joins = [i for i, line in enumerate(plan) if "Join LeftSemi" in line]
    assert joins and all("Aggregate" in plan[i + 1] for i in joins)


def test_only_frequent_keys_are_cut_into_buckets(spark, monkeypatch):
    monkeypatch.setattr(reach, "ROWS_PER_BUCKET", 2)

    def maxima(rows):
        events = spark.createDataFrame([("bookings", 0, key, time, 0) for key, time in rows], "target string, slot int, key long, time long, kind int")
        found = reach.running_max(events, {"last": F.col("time")}, 5)
        return {(r["key"], r["time"]): r["last"] for r in found.collect()}, found._jdf.queryExecution().optimizedPlan().toString()

    found, plan = maxima([(key, time) for key in range(5) for time in (key, key + 10)])
    assert found == {(key, time): None if time == key else key for key in range(5) for time in (key, key + 10)}
    assert "Join" not in plan
    found, _ = maxima([(7, time) for time in range(9)] + [(8, 3), (8, 5)])
    assert found == {(7, time): time - 1 if time else None for time in range(9)} | {(8, 3): None, (8, 5): 3}


def test_many_folded_patches_meet_unsorted_rows(spark, monkeypatch):
    monkeypatch.setattr(reach, "FEW_KEYS", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many messages
    try:
        merged = U.ordered_upsert(table(spark, [{"id": 1, "estado": "x"}, {"id": 1}, {"_idServicio": 5}, {"id": 2}]),
                                  patches(spark, [(1, "id", {"id": 1, "estado": "a"}), (2, "id", {"id": 3})]), "id", COLS)
        plan = merged._jdf.queryExecution().executedPlan().toString().splitlines()
        got = {(tuple(r), n) for r, n in collections.Counter(merged.collect()).items()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {((1, None, None, "a"), 2), ((None, 5, None, None), 1), ((2, None, None, None), 1), ((3, None, None, None), 1)}
    joins = [line for line in plan if "LeftOuter" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
