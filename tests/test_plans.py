import pytest
from conftest import data_dir

from tourlake import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


REPORTS = [
    "admin_dashboard", "top_interests", "top_active_providers", "bookings_with_service", "orphan_bookings",
    "provider_dashboard", "provider_bookings_by_gender", "provider_bookings_by_marital_status",
    "provider_dashboards_all", "provider_bookings_by_country_all",
]


@pytest.mark.parametrize("name", REPORTS + ["normalize_messages", "reject_messages", "detect_key"])
def test_no_python_evaluation(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_provider_filter_reaches_the_scan(spark):
    p = plan(jobs.provider_bookings_by_country(spark, data_dir("sf0.01")))
    assert "EqualTo(idProveedor,1)" in p


def test_scans_read_only_needed_columns(spark):
    df = jobs.provider_bookings_by_gender(spark, data_dir("sf0.01"))
    p = plan(df)
    assert "struct<_idServicio:bigint,_idTurista:bigint>" in p
    assert "struct<idTurista:bigint,genero:string>" in p


@pytest.mark.parametrize("name", ["top_interests", "top_active_providers"])
def test_top_k_without_full_sort(spark, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, data_dir("sf0.01")))


def test_bookings_are_counted_before_the_join(spark):
    text = optimized(jobs.provider_booking_counts_all(spark, data_dir("sf0.01")))
    join_at = text.index("Join LeftOuter")
    assert "Aggregate [_idServicio" in text[join_at:]
