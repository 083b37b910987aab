import duckdb
import pytest
from pyspark.sql import functions as F

from tourlake import schemas
from tourlake.operators import normalize as N


def parse(spark, items):
    """items: (queue, body bytes); seq is the position."""
    rows = [(i + 1, q, None, b) for i, (q, b) in enumerate(items)]
    env = spark.createDataFrame(rows, schemas.ENVELOPE)
    return {r.seq: r for r in N.parse_envelopes(env).collect()}


def wrap(text: str, times: int) -> str:
    import json

    for _ in range(times):
        text = json.dumps(text)
    return text


# Bodies below are made up for the tests, including the deliberately broken ones.
DECODING = [
    (b'{"id":1}', None),
    (wrap('{"id":1}', 1).encode(), None),
    (wrap('{"id":1}', 4).encode(), None),
    (wrap('{"id":1}', 5).encode(), "not_an_object"),
    (b"[1]", "not_an_object"),
    (b"7", "not_an_object"),
    (b"null", "not_an_object"),
    (b'"hola"', "not_an_object"),
    (b"", "malformed_json"),
    (b"{'a':1}", "malformed_json"),
    (b'{"id":1} x', "malformed_json"),
    (b'{"id":1},{"b":2}', "malformed_json"),
    (b'{"id":1}]', "malformed_json"),
    (b'{"id":NaN}', "malformed_json"),
    (b'{"id":1,"id":2}', "malformed_json"),
    (b"\xef\xbb\xbf{}", "malformed_json"),
    (b"\xff", "invalid_utf8"),
    (b"\xed\xa0\x80", "invalid_utf8"),
    (b"\xc0\xaf", "invalid_utf8"),
    (b"{}", None),
    (b'  {"id" : 1 }\n', None),
]


@pytest.mark.parametrize("body, reason", DECODING)
def test_decoding(spark, body, reason):
    r = parse(spark, [("queue_reservas", body)])[1]
    assert r.reason == reason


def test_unknown_queue_first(spark):
    r = parse(spark, [("Queue_Services", b"\xff"), ("queue_reserva", b'{"id":1}')])
    assert r[1].reason == "unknown_queue" and r[2].reason == "unknown_queue"


def names(r, col="shaped"):
    return [f.name for f in r[col]]


def test_reshaping_rules(spark):
    items = [
        ("queue_proveedor", b'{"id":1,"usuarios_id":5,"usuarios":{"id":9,"x":0}}'),
        ("queue_proveedor", b'{"usuarios_id":5,"usuarios":{"id":null}}'),
        ("queue_servicioxpreferencia", b'{"_idPreferencias":5,"preferencia":{"_idPreferencias":null}}'),
        ("queue_turistaxpreferencia", b'{"_idTuristaXPreferencia":3,"preferencia":{"_idPreferencias":8}}'),
        ("my_queue_turistxpreferences", b'{"intereses":["yoga","spa"],"pais":["CR","CO"],"x":[]}'),
        ("my_queue_turistxpreferences", b'{"intereses":["a",null,true,false,2]}'),
        ("my_queue_turistxpreferences", b'{"intereses":[],"pais":["CR"]}'),
        ("my_queue_turistxpreferences_estadocivil", b'{"intereses":"spa"}'),
        ("queue_services", b'{"a":null,"b":"","c":0,"d":false}'),
        ("queue_proveedor", b'{"usuarios":"x","id":2}'),
    ]
    r = parse(spark, items)
    assert dict(r[1].patch) == {"id": "1", "usuarios_id": "9"}
    assert names(r[2], "clean") == ["usuarios_id"]
    assert names(r[3], "clean") == []
    assert names(r[4]) == ["_idPreferencias", "_idTuristaXPreferencias"]
    assert names(r[5]) == ["intereses", "pais", "x"]
    assert r[5].reason == "unknown_field"
    assert r[6].reason is None and dict(r[6].patch) == {"intereses": "a,None,True,False,2"}
    assert r[7].reason == "non_scalar_field"
    assert r[8].reason is None and dict(r[8].patch) == {"intereses": "spa"}
    assert names(r[9], "clean") == ["b", "c", "d"]
    assert names(r[10]) == ["usuarios", "id"]


def test_interest_lists_join_in_order(spark):
    r = parse(spark, [("my_queue_turistxpreferences", b'{"pais":"CR","intereses":["yoga","spa","yoga"]}')])[1]
    assert dict(r.patch) == {"pais": "CR", "intereses": "yoga,spa,yoga"}


@pytest.mark.parametrize(
    "body, key",
    [
        (b'{"serviceId":1,"idProveedor":2}', "serviceId"),
        (b'{"idProveedor":2,"serviceId":1}', "idProveedor"),
        (b'{"id":null,"_idServicio":7}', "_idServicio"),
        (b'{"idTurista":4,"pais":"CR"}', None),
        (b'{"ID":0}', "ID"),
    ],
)
def test_key_detection(spark, body, key):
    r = parse(spark, [("queue_services", body)])[1]
    assert r.key_field == key


def test_values_are_checked(spark):
    items = [
        ("queue_services", b'{"serviceid":1.7}'),
        ("queue_services", b'{"serviceid":1.0}'),
        ("queue_services", b'{"serviceid":"7"}'),
        ("queue_services", b'{"serviceid":7,"estado":true}'),
        ("queue_services", b'{"serviceid":7,"estado":2147483648}'),
        ("queue_reservas", b'{"id":9223372036854775807}'),
        ("queue_reservas", b'{"id":9223372036854775808}'),
        ("queue_reservas", b'{"id":1,"estado":1}'),
        ("queue_services", b'{"id":1,"ID":2}'),
    ]
    r = parse(spark, items)
    assert [r[i].reason for i in range(1, 10)] == [
        "bad_value", "bad_value", "bad_value", None, "bad_value", None, "bad_value", "bad_value", "unknown_field",
    ]
    assert dict(r[4].patch) == {"serviceid": "7", "estado": "1"}


def test_reject_summary_counts_each_seq_once(spark):
    items = [("nope", b"{}"), ("nope", b"{}"), ("queue_reservas", b"[]")]
    rows = [(1, "nope", None, b"{}"), (1, "nope", None, b"{}"), (2, "queue_reservas", None, b"[]")]
    env = spark.createDataFrame(rows, schemas.ENVELOPE)
    got = {(r.queue, r.reason): r.total for r in N.reject_summary(N.parse_envelopes(N.distinct_envelopes(env))).collect()}
    assert got == {("nope", "unknown_queue"): 1, ("queue_reservas", "not_an_object"): 1}
    assert len(items) == 3


def test_late_envelopes_match_brute_force(spark):
    import datetime as dt

    from tourlake.operators import arrival

    t0 = dt.datetime(2026, 1, 1)
    # Arrival positions and publish times made up for the test; None is an unknown time.
    times = [0, 10, 20, None, 200, 50, 210, 90, 300, 30]
    rows = [(i + 1, "q", None if m is None else t0 + dt.timedelta(minutes=m), b"{}") for i, m in enumerate(times)]
    env = spark.createDataFrame(rows, schemas.ENVELOPE)
    got = sorted((r.seq, r.lag_seconds) for r in arrival.late_envelopes(env, 3600, rows_per_bucket=3).collect())
    want = []
    for i, m in enumerate(times):
        before = [x for x in times[:i] if x is not None]
        if m is not None and before and (max(before) - m) * 60 > 3600:
            want.append((i + 1, (max(before) - m) * 60))
    assert got == sorted(want)
