"""Insights and the results of an ingest, against plain Python over whole tables with odd rows."""

import collections
import datetime
import itertools
import json
import re
import unicodedata

import pytest
import regex
from conftest import data_dir

from tourlake import jobs, schemas, session
from tourlake.functions import labels
from tourlake.plans import insights, reports
from tourlake.plans import ingest as I
from tourlake.sources import tables as S


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


def stored(spark, folder, name):
    return [r.asDict() for r in S.read_table(spark, folder, name).collect()]


@pytest.mark.parametrize("block", [insights.SERVICES_PER_BLOCK, 2])
def test_co_booked_services(spark, folder, monkeypatch, block):
    monkeypatch.setattr(insights, "SERVICES_PER_BLOCK", block)
    tourists = collections.defaultdict(set)
    for b in stored(spark, folder, "bookings"):
        if b["_idTurista"] is not None and b["_idServicio"] is not None:
            tourists[b["_idServicio"]].add(b["_idTurista"])
    booked = collections.defaultdict(set)
    for service, those in tourists.items():
        for t in those:
            booked[t].add(service)
    active = {s["serviceid"] for s in stored(spark, folder, "services") if s["estado"] == 1}
    want = set()
    for service, those in tourists.items():
        shared = collections.Counter(o for t in those for o in booked[t] if o != service and o in active)
        ranked = sorted((-n / (len(those) + len(tourists[o]) - n), o, n) for o, n in shared.items())[:10]
        want |= {(service, rank, o, n, -s) for rank, (s, o, n) in enumerate(ranked, 1)}
    assert {tuple(r) for r in jobs.co_booked_services(spark, folder).collect()} == want


def test_co_booked_services_store_no_pairs(spark, monkeypatch):
    written = []
    materialize = session.materialize

    def counted(df, name):
        out = materialize(df, name)
        written.append(out.count())
        return out

    monkeypatch.setattr(session, "materialize", counted)
    monkeypatch.setattr(insights, "TOURISTS_PER_PART", 2)
    bookings = spark.createDataFrame([(t, s) for t in range(3) for s in range(60)], "_idTurista long, _idServicio long")
    services = spark.createDataFrame([(s, 1) for s in range(60)], "serviceid long, estado int")
    got = {tuple(r) for r in insights.co_booked_services(bookings, services, 2).collect()}
    assert got == {(s, rank, o, 3, 1.0) for s in range(60) for rank, o in enumerate([o for o in range(3) if o != s][:2], 1)}
    assert sum(written) <= 3 * bookings.count()


def plain_key(text):
    text = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M")).casefold()
    return re.sub(f"[{labels.WHITE_SPACE}]+", " ", text).strip()


def test_label_variants(spark, folder):
    want = set()
    for name, schema in schemas.TABLES.items():
        rows = stored(spark, folder, name)
        for field in [f.name for f in schema.fields if f.dataType.simpleString() == "string"]:
            totals = collections.Counter(r[field] for r in rows if r[field] is not None)
            groups = collections.defaultdict(list)
            for value in totals:
                groups[plain_key(value)].append(value)
            for group in groups.values():
                label = min(group, key=lambda v: (-totals[v], v))
                want |= {(name, field, v, label, totals[v]) for v in group if len(group) > 1}
    assert {tuple(r) for r in jobs.label_variants(spark, folder).collect()} == want


def test_label_keys(spark):
    same = ["San  José", "san jose", " SAN JOSÉ ", "San Jose", "ſan josé"]
    other = ["San-José", "José San", "", None]
    rows = spark.createDataFrame([(x,) for x in same + other], "label string").select("label", labels.folded("label").alias("key"))
    keys = {r.label: r.key for r in rows.collect()}
    assert {keys[x] for x in same} == {"san jose"} and len({keys[x] for x in other} | {"san jose"}) == 5


def test_interest_pairs(spark, folder):
    alone, pairs, n = collections.Counter(), collections.Counter(), 0
    for row in stored(spark, folder, "searches") + stored(spark, folder, "interests"):
        parts = {p.strip(" \t\n\r\x0b\x0c\xa0") for p in (row["intereses"] or "").split(",")} - {"", "None"}
        names = sorted({unicodedata.normalize("NFC", p).lower() for p in parts})
        n += bool(names)
        alone.update(names)
        pairs.update(itertools.combinations(names, 2))
    got = {(r.interest, r.other): r for r in jobs.interest_pairs(spark, folder).collect()}
    assert {k: (r.interest_total, r.other_total, r.together) for k, r in got.items()} == {
        (a, b): (alone[a], alone[b], t) for (a, b), t in pairs.items()}
    assert all(r.lift == pytest.approx(r.together * n / r.interest_total / r.other_total) for r in got.values())


def test_tourist_profiles(spark, folder):
    rows, sent = stored(spark, folder, "tourists"), collections.defaultdict(list)
    for m in sorted(jobs._patches(spark, folder, "tourists").collect(), key=lambda m: m.seq):
        sent[m.idTurista].append(m.asDict())
    mine = collections.defaultdict(list)
    for r in rows:
        mine[r["idTurista"]].append(r)
    want = set()
    for tourist in (mine.keys() | sent.keys()) - {None}:
        profile = []
        for c in ("genero", "pais", "estadoCivil"):
            new = [m[c] for m in sent[tourist] if m[c] is not None]
            old = collections.Counter(r[c] for r in mine[tourist] if r[c] is not None)
            profile.append(new[-1] if new else min(old, key=lambda v: (-old[v], v), default=None))
        want.add((tourist, *profile, len(mine[tourist]) + len(sent[tourist])))
    got = jobs.tourist_profiles(spark, folder).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_changes_lead_from_the_given_to_the_final_tables(spark):
    folder = data_dir("odd")
    count = lambda df: collections.Counter((r.target, r.row) for r in df.collect())
    before, after = count(I.tables_as_rows(S.read_tables(spark, folder))), count(jobs.batch_ingest(spark, folder))
    changes = {(r.target, r.row): r.copies for r in jobs.table_changes(spark, folder).collect()}
    assert changes == {k: after[k] - before[k] for k in before.keys() | after.keys() if after[k] != before[k]}


def test_reports_read_the_ingested_tables(spark):
    folder = data_dir("odd")
    got = collections.Counter((r.report, r.record) for r in jobs.reports_from_ingest(spark, folder).collect())
    final = [(r.target, json.loads(r.row)) for r in jobs.batch_ingest(spark, folder).collect()]
    services = [row for target, row in final if target == "services"]
    dashboard = {"nombre_empresa": "Todos", "total_servicios": len(services), "activos": sum(s["estado"] == 1 for s in services),
                 "inactivos": sum(s["estado"] == 0 for s in services)}
    assert [json.loads(record) for report, record in got if report == "admin_dashboard"] == [dashboard]
    assert got["tourist_count", json.dumps({"total": sum(t == "tourists" for t, _ in final)}, separators=(",", ":"))] == 1
    assert {report for report, _ in got} == {*reports.MARKETPLACE_REPORTS, *reports.ALL_PROVIDER_REPORTS} - {"bookings_with_service"}


def test_interest_supply(spark, folder):
    wanted = collections.Counter()
    for row in stored(spark, folder, "searches") + stored(spark, folder, "interests"):
        parts = {p.strip(" \t\n\r\x0b\x0c\xa0") for p in (row["intereses"] or "").split(",")} - {"", "None"}
        wanted.update({unicodedata.normalize("NFC", p).lower() for p in parts})
    names = collections.defaultdict(set)
    for s in stored(spark, folder, "services"):
        if s["estado"] == 1 and s["serviceid"] is not None and s["serviceName"] is not None:
            names[unicodedata.normalize("NFC", s["serviceName"]).lower()].add(s["serviceid"])
    booked = collections.Counter(b["_idServicio"] for b in stored(spark, folder, "bookings"))
    want = set()
    for interest, rows in wanted.items():
        phrase = regex.compile(r"(?<![\p{L}\p{M}\p{N}])" + regex.escape(interest) + r"(?![\p{L}\p{M}\p{N}])")
        offering = {service for name, those in names.items() if interest in name and phrase.search(name) for service in those}
        want.add((interest, rows, len(offering), sum(booked[service] for service in offering)))
    assert {tuple(r) for r in jobs.interest_supply(spark, folder).collect()} == want
    assert any(services for _, _, services, _ in want)


def test_booking_status_changes(spark, folder):
    status = lambda text: None if text is None else text.strip(" \t\n\r\x0b\x0c\xa0").lower()
    now = collections.defaultdict(list)
    for row in stored(spark, folder, "bookings"):
        if row["id"] is not None:
            now[row["id"]].append(status(row["estado"]))
    changes, moved = collections.Counter(), collections.defaultdict(set)
    for m in sorted(jobs._patches(spark, folder, "bookings").collect(), key=lambda m: m.seq):
        if m.id is None:
            continue
        if m.id not in now:
            now[m.id] = [status(m.estado)]
        elif m.estado is not None:
            for before in now[m.id]:
                if before != status(m.estado):
                    changes[before, status(m.estado)] += 1
                    moved[before, status(m.estado)].add(m.id)
            now[m.id] = [status(m.estado)] * len(now[m.id])
    got = {(r.from_estado, r.to_estado): (r.changes, r.bookings) for r in jobs.booking_status_changes(spark, folder).collect()}
    assert got == {pair: (n, len(moved[pair])) for pair, n in changes.items()}


def test_long_integers_in_lists_keep_their_digits(spark, tmp_path):
    digits = "123456789012345678901234567890123456789012345"
    body = '{"intereses": ["spa", %s, 7, 2.5, -%s, true, null]}' % (digits, digits)  # made up for the test
    row = [(1, "my_queue_turistxpreferences", None, bytearray(body.encode()))]
    spark.createDataFrame(row, schemas.ENVELOPE).write.parquet(str(tmp_path / "queue_messages.parquet"))
    assert jobs.join_list_fields(spark, str(tmp_path)).first().intereses == f"spa,{digits},7,2.5,-{digits},True,None"
