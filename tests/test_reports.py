import collections

import duckdb
import pytest
from conftest import data_dir
from fixtures import tables

from tourlake import jobs
from tourlake.plans import report_sql as Q
from tourlake.plans import reports as R


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def bag(df):
    return collections.Counter(rows(df))


def test_admin_dashboard(t):
    assert rows(R.admin_dashboard(t["services"])) == [("Todos", 6, 3, 1)]


def test_admin_dashboard_empty(spark):
    empty = tables(spark, {"services": []})
    assert rows(R.admin_dashboard(empty["services"])) == [("Todos", 0, 0, 0)]


def test_group_counts(t):
    assert bag(R.interests_by_country(t["interests"])) == collections.Counter(
        [("CR", "spa", 2), ("CO", "spa", 1), (None, "surf", 1)]
    )
    assert bag(R.providers_by_company(t["providers"])) == collections.Counter([("Sol", 2), ("Luna", 1), (None, 1)])
    assert rows(R.tourist_count(t["tourists"])) == [(4,)]
    assert bag(R.tourists_by_gender(t["tourists"])) == collections.Counter([("F", 1), ("M", 2), (None, 1)])
    assert bag(R.tourists_by_country(t["tourists"])) == collections.Counter([("CO", 2), ("CR", 2)])


def test_preferences_keep_text_whole(t):
    got = bag(R.preferences_by_demographic(t["searches"]))
    assert got == collections.Counter(
        [("F", "soltero", "spa,yoga", 2), ("F", "soltero", "yoga,spa", 1), ("M", "casado", None, 1)]
    )


def test_top_k_order(t):
    assert rows(R.top_interests(t["searches"])) == [("spa,yoga", 2), ("yoga,spa", 1), (None, 1)]
    assert rows(R.top_active_providers(t["providers"], t["services"])) == [("Sol", 2), ("Luna", 1)]


def test_bookings_with_service(t):
    got = {r[0]: r[4] for r in rows(R.bookings_with_service(t["bookings"], t["services"]))}
    assert got == {1: "Spa", 2: "Spa", 3: "Yoga", 4: "Spa", 5: None, 6: "Surf", 7: "Spa"}


@pytest.mark.parametrize(
    "p, expected",
    [(1, ("Sol", 3, 1, 1)), (3, ("Sin nombre", 1, 1, 0)), (4, (None, 1, 0, 0)), (77, ("Sin nombre", 0, 0, 0))],
)
def test_provider_dashboard(t, p, expected):
    assert rows(R.provider_dashboard(t["providers"], t["services"], p)) == [expected]


def test_provider_reports(t):
    b, s, tu = t["bookings"], t["services"], t["tourists"]
    assert rows(R.provider_service_count(s, 1)) == [(3,)]
    assert bag(R.provider_service_list(s, 1)) == collections.Counter([(101, "Spa", 1), (102, "Spa", 0), (103, "Yoga", None)])
    assert rows(R.provider_booking_count(b, s, 1)) == [(5,)]
    assert rows(R.provider_bookings_by_service(b, s, 1)) == [("Spa", 4), ("Yoga", 1)]
    assert bag(R.provider_bookings_by_status(b, s, 1)) == collections.Counter([("confirmada", 3), ("pendiente", 2)])
    assert bag(R.provider_bookings_by_gender(b, s, tu, 1)) == collections.Counter([("F", 1), ("M", 2), (None, 1)])
    assert bag(R.provider_bookings_by_country(b, s, tu, 1)) == collections.Counter([("CO", 2), ("CR", 2)])
    assert rows(R.provider_bookings_by_marital_status(b, s, tu, 1)) == [("casado", 2), ("soltero", 1), (None, 1)]


def test_provider_counts_of_unknown_provider(t):
    assert rows(R.provider_booking_count(t["bookings"], t["services"], -5)) == [(0,)]
    assert rows(R.provider_service_count(t["services"], 77)) == [(0,)]


@pytest.mark.parametrize("bad", [0, None, "abc", 1.5, True])
def test_bad_provider_is_rejected(t, bad):
    with pytest.raises(ValueError):
        R.provider_dashboard(t["providers"], t["services"], bad)


def test_orphan_bookings(t):
    got = {r[0]: (r[4], r[5]) for r in rows(R.orphan_bookings(t["bookings"], t["services"], t["tourists"]))}
    assert got == {4: (False, True), 5: (True, False), 7: (False, True)}


def test_all_provider_reports_match_single_provider(t):
    b, s, tu, pr = t["bookings"], t["services"], t["tourists"], t["providers"]
    dash = {r[0]: r[1:] for r in rows(R.provider_dashboards_all(pr, s))}
    for p in dash:
        assert dash[p] == rows(R.provider_dashboard(pr, s, p))[0]
    counts = dict(rows(R.provider_booking_counts_all(b, s)))
    assert counts == {1: 5, 2: 1, 3: 0, 4: 0}
    by_gender = collections.Counter({(r[0], r[1]): r[2] for r in rows(R.provider_bookings_by_gender_all(b, s, tu))})
    assert by_gender[(1, "M")] == 2 and by_gender[(2, "F")] == 1


SQL_OF = {
    "admin_dashboard": Q.ADMIN_DASHBOARD_SQL,
    "preferences_by_demographic": Q.SEARCHES_PER_DEMOGRAPHIC_SQL,
    "interests_by_country": Q.INTERESTS_PER_COUNTRY_SQL,
    "providers_by_company": Q.PROVIDERS_PER_COMPANY_SQL,
    "tourist_count": Q.TOURIST_ROWS_SQL,
    "tourists_by_gender": Q.TOURISTS_PER_GENDER_SQL,
    "top_interests": Q.TOP_TEN_INTERESTS_SQL,
    "top_active_providers": Q.TOP_FIVE_ACTIVE_PROVIDERS_SQL,
    "tourists_by_country": Q.TOURISTS_PER_COUNTRY_SQL,
    "bookings_with_service": Q.BOOKINGS_WITH_SERVICE_NAME_SQL,
    "orphan_bookings": Q.ORPHAN_BOOKINGS_SQL,
    "provider_dashboard": Q.PROVIDER_ONE_DASHBOARD_SQL,
    "provider_service_count": Q.PROVIDER_ONE_SERVICE_COUNT_SQL,
    "provider_service_list": Q.PROVIDER_ONE_SERVICE_LIST_SQL,
    "provider_booking_count": Q.PROVIDER_ONE_BOOKING_COUNT_SQL,
    "provider_bookings_by_service": Q.PROVIDER_ONE_BOOKINGS_PER_SERVICE_SQL,
    "provider_bookings_by_status": Q.PROVIDER_ONE_BOOKINGS_PER_STATUS_SQL,
    "provider_bookings_by_gender": Q.PROVIDER_ONE_BOOKINGS_PER_GENDER_SQL,
    "provider_bookings_by_country": Q.PROVIDER_ONE_BOOKINGS_PER_COUNTRY_SQL,
    "provider_bookings_by_marital_status": Q.PROVIDER_ONE_BOOKINGS_PER_MARITAL_STATUS_SQL,
    "provider_dashboards_all": Q.ALL_PROVIDER_DASHBOARDS_SQL,
    "provider_booking_counts_all": Q.ALL_PROVIDER_BOOKING_COUNTS_SQL,
    "provider_bookings_by_service_all": Q.ALL_PROVIDER_BOOKINGS_PER_SERVICE_SQL,
    "provider_bookings_by_status_all": Q.ALL_PROVIDER_BOOKINGS_PER_STATUS_SQL,
    "provider_bookings_by_gender_all": Q.ALL_PROVIDER_BOOKINGS_PER_GENDER_SQL,
    "provider_bookings_by_country_all": Q.ALL_PROVIDER_BOOKINGS_PER_COUNTRY_SQL,
    "provider_bookings_by_marital_status_all": Q.ALL_PROVIDER_BOOKINGS_PER_MARITAL_STATUS_SQL,
    "table_scan": Q.SERVICES_AS_STORED_SQL,
}

ORDERED = {"top_interests", "top_active_providers", "provider_bookings_by_service", "provider_bookings_by_marital_status"}


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    for name in ["providers", "services", "tourists", "bookings", "searches", "interests"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir('sf0.01')}/{name}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(SQL_OF))
def test_report_matches_sql(spark, duck, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.01"))
    got = rows(df)
    want = [tuple(r) for r in duck.execute(SQL_OF[name]).fetchall()]
    if name in ORDERED:
        assert got == want
    else:
        assert collections.Counter(got) == collections.Counter(want)


@pytest.mark.parametrize("name", ["provider_dashboards_all", "provider_bookings_by_gender_all", "orphan_bookings"])
def test_reports_on_odd_rows(spark, name):
    con = duckdb.connect()
    for n in ["providers", "services", "tourists", "bookings"]:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{data_dir('odd')}/{n}.parquet'")
    got = collections.Counter(rows(getattr(jobs, name)(spark, data_dir("odd"))))
    assert got == collections.Counter(tuple(r) for r in con.execute(SQL_OF[name]).fetchall())


def test_catalog_tables_feed_reports(spark, t):
    from tourlake.sources import tables as S

    t["services"].createOrReplaceTempView("services_in_catalog")
    services = S.read_catalog_table(spark, "services", "services_in_catalog")
    assert rows(R.admin_dashboard(services)) == [("Todos", 6, 3, 1)]
