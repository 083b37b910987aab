"""Every message-level job against the one-message-at-a-time model, over the odd-rows envelopes."""

import duckdb
import pytest
from conftest import data_dir

from tourlake import jobs


def run(spark, name):
    return {r.seq: r for r in getattr(jobs, name)(spark, data_dir("odd")).collect()}


def integral(v):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if -(2**63) <= v < 2**63 else None


#: Made-up preference messages: queue, body, then the fields and the preference id that are expected, and after the
#: renaming rule the fields and the id of the tourist's preference.
PREFERENCES = [
    ("queue_servicioxpreferencia", '{"a": 1, "preferencia": {"_idPreferencias": 7}}', ["a", "_idPreferencias"], 7, None, None),
    ("queue_servicioxpreferencia", '{"preferencia": {"_idPreferencias": null}, "a": 1}', ["a", "_idPreferencias"], None, None, None),
    ("queue_servicioxpreferencia", '{"preferencia": {"other": 3}, "a": 1}', ["a"], None, None, None),
    ("queue_servicioxpreferencia", '{"preferencia": 5}', ["preferencia"], None, None, None),
    ("queue_turistaxpreferencia", '{"_idPreferencias": 1, "b": 2, "preferencia": {"_idPreferencias": 9}}',
     ["_idPreferencias", "b"], 9, ["_idPreferencias", "b", "preferencia"], None),
    ("queue_turistaxpreferencia", '{"_idTuristaXPreferencia": 4, "b": 2}',
     ["_idTuristaXPreferencia", "b"], None, ["b", "_idTuristaXPreferencias"], 4),
]


def test_preference_rules(spark, tmp_path):
    rows = [(i, queue, None, bytearray(body.encode())) for i, (queue, body, *_) in enumerate(PREFERENCES)]
    spark.createDataFrame(rows, "seq long, queue string, published_at timestamp, body binary").write.parquet(
        str(tmp_path / "queue_messages.parquet"))
    lifted = {r.seq: (list(r.fields), r._idPreferencias) for r in jobs.flatten_preference_id(spark, str(tmp_path)).collect()}
    assert lifted == {i: (fields, value) for i, (_, _, fields, value, _, _) in enumerate(PREFERENCES)}
    renamed = {r.seq: (list(r.fields), r._idTuristaXPreferencias) for r in jobs.rename_field(spark, str(tmp_path)).collect()}
    assert renamed == {i: (p[4], p[5]) for i, p in enumerate(PREFERENCES) if p[4]}


def test_late_envelopes_over_odd_table(spark):
    folder = data_dir("odd")
    raw = duckdb.connect().execute(
        f"SELECT DISTINCT seq, epoch_us(published_at) FROM '{folder}/queue_messages.parquet' ORDER BY seq"
    ).fetchall()
    want, newest = {}, None
    for seq, ts in raw:
        if ts is not None and newest is not None and newest - ts > 3600 * 10**6:
            want[seq] = (newest - ts) // 10**6
        if ts is not None:
            newest = ts if newest is None else max(newest, ts)
    got = {r.seq: r.lag_seconds for r in jobs.late_envelopes(spark, folder).collect()}
    assert got == want
