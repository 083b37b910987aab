import collections
import json

import pytest
from conftest import data_dir

from tourlake import jobs, schemas, session
from tourlake.plans import ingest as I
from tourlake.plans import reports as R
from tourlake.sources import tables as S


def as_dicts(df):
    return [r.asDict() for r in df.collect()]


def test_report_json_round_trip(spark):
    folder = data_dir("odd")
    records = [json.loads(r.record) for r in jobs.report_json(spark, folder).collect()]
    assert all(list(rec) == ["genero", "total"] for rec in records)
    want = collections.Counter(tuple(r) for r in R.tourists_by_gender(S.read_table(spark, folder, "tourists")).collect())
    assert collections.Counter((rec["genero"], rec["total"]) for rec in records) == want


def test_marketplace_export_round_trip(spark):
    folder = data_dir("sf0.001")
    got = collections.defaultdict(collections.Counter)
    for r in jobs.export_marketplace_reports(spark, folder).collect():
        got[r.report][json.dumps(json.loads(r.record), sort_keys=False)] += 1
    tables = S.read_tables(spark, folder)
    for name in R.MARKETPLACE_REPORTS:
        df = R.marketplace_report(name, tables)
        want = collections.Counter(json.dumps(d) for d in as_dicts(df))
        assert got[name] == want, name


def test_provider_export_rejects_bad_provider(spark):
    with pytest.raises(ValueError):
        jobs.export_provider_reports(spark, data_dir("sf0.001"), p=0)


def test_provider_export_always_has_one_dashboard_row(spark):
    rows = jobs.export_provider_reports(spark, data_dir("sf0.001"), p=-12345).collect()
    by_report = collections.Counter(r.report for r in rows)
    assert by_report["provider_dashboard"] == 1
    assert by_report["provider_service_count"] == 1 and by_report["provider_booking_count"] == 1
    dash = json.loads([r.record for r in rows if r.report == "provider_dashboard"][0])
    assert dash == {"nombre_empresa": "Sin nombre", "total_servicios": 0, "activos": 0, "inactivos": 0}


@pytest.fixture(scope="module")
def final_tables(spark):
    folder = data_dir("odd")
    root = session.new_folder(spark, "state")
    start = S.read_tables(spark, folder)
    I.batch_ingest(spark, start, S.read_envelopes(spark, folder), root)
    return I.read_state(spark, root, start)


@pytest.mark.parametrize(
    "live, report",
    [
        ("live_admin_dashboard", lambda t: R.admin_dashboard(t["services"])),
        ("live_top_interests", lambda t: R.top_interests(t["searches"])),
        ("live_top_active_providers", lambda t: R.top_active_providers(t["providers"], t["services"])),
        ("live_provider_dashboard", lambda t: R.provider_dashboard(t["providers"], t["services"], 1)),
    ],
)
def test_live_reports_equal_reports_over_final_tables(spark, final_tables, live, report):
    got = [tuple(r) for r in getattr(jobs, live)(spark, data_dir("odd")).collect()]
    want = [tuple(r) for r in report(final_tables).collect()]
    assert got == want
    assert set(schemas.TABLES) == set(final_tables)
