"""Marketplace reports as DataFrames over the six state tables.

Every report is a lazy DataFrame: filters reach the Parquet scan, counts are
partial aggregates before any shuffle, and the multi-table reports aggregate
each side down to its join key before joining, so a service or provider that
owns a large share of all bookings becomes one pre-counted row instead of a
skewed join partition.  Ordering ties go by the group key ascending (code
point order), NULL last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.session import materialize


def _n(name: str) -> F.Column:
    return F.count(F.lit(1)).alias(name)


def check_provider(p) -> int:
    """The provider number of a one-provider report: an integer other than 0."""
    if isinstance(p, bool) or not isinstance(p, int):
        raise ValueError(f"provider number must be an integer, got {p!r}")
    if p == 0:
        raise ValueError("provider number 0 is not valid")
    return p


def _top(df: DataFrame, count_col: str, key: str, k: int | None) -> DataFrame:
    ordered = df.orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return ordered.limit(k) if k is not None else ordered


# ---- whole marketplace -------------------------------------------------------

def admin_dashboard(services: DataFrame) -> DataFrame:
    """One row: 'Todos' and the counts of all, active (estado 1) and inactive (estado 0) services."""
    return services.agg(
        F.lit("Todos").alias("nombre_empresa"),
        _n("total_servicios"),
        F.count_if(F.col("estado") == 1).alias("activos"),
        F.count_if(F.col("estado") == 0).alias("inactivos"),
    )


def preferences_by_demographic(searches: DataFrame) -> DataFrame:
    """Searches per gender, marital status and exact interest text."""
    return searches.groupBy("genero", "estadoCivil", "intereses").agg(_n("total"))


def interests_by_country(interests: DataFrame) -> DataFrame:
    """Declared interest texts per country."""
    return interests.groupBy("pais", "intereses").agg(_n("total"))


def providers_by_company(providers: DataFrame) -> DataFrame:
    """Provider rows per company name."""
    return providers.groupBy("nombre_empresa").agg(_n("total"))


def tourist_count(tourists: DataFrame) -> DataFrame:
    """Number of tourist rows (not distinct tourists)."""
    return tourists.agg(_n("total"))


def tourists_by_gender(tourists: DataFrame) -> DataFrame:
    """Tourist rows per exact gender value."""
    return tourists.groupBy("genero").agg(_n("total"))


def top_interests(searches: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent interest texts among searches."""
    return _top(searches.groupBy("intereses").agg(_n("total")), "total", "intereses", k)


def top_active_providers(providers: DataFrame, services: DataFrame, k: int = 5) -> DataFrame:
    """The k company names with most (provider row, active service) pairs on providers.id."""
    active = (
        services.filter(F.col("estado") == 1)
        .filter(F.col("idProveedor").isNotNull())
        .groupBy("idProveedor")
        .agg(_n("_c"))
    )
    p = providers.filter(F.col("id").isNotNull()).select("id", "nombre_empresa")
    pairs = p.join(active, p["id"] == active["idProveedor"])
    counted = pairs.groupBy("nombre_empresa").agg(F.sum("_c").cast("bigint").alias("total"))
    return _top(counted, "total", "nombre_empresa", k)


def tourists_by_country(tourists: DataFrame) -> DataFrame:
    """Tourist rows per country, as name/value pairs for a chart."""
    return tourists.groupBy(F.col("pais").alias("name")).agg(_n("value"))


def bookings_with_service(bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Every booking with its service name (one row per matching service), NULL when unknown."""
    s = services.filter(F.col("serviceid").isNotNull()).select(F.col("serviceid").alias("_sid"), "serviceName")
    return bookings.join(s, bookings["_idServicio"] == s["_sid"], "left").select(
        "id", "_idServicio", "_idTurista", "estado", "serviceName"
    )


def orphan_bookings(bookings: DataFrame, services: DataFrame, tourists: DataFrame) -> DataFrame:
    """Bookings whose service or tourist is unknown, with a flag for each.

    The known numbers are stored first: their size then decides between sending them to all tasks and
    a join that adaptive execution can split where one service has many bookings.
    """
    sids = materialize(services.select(F.col("serviceid").alias("_sid")).dropna().distinct(), "known-services")
    tids = materialize(tourists.select(F.col("idTurista").alias("_tid")).dropna().distinct(), "known-tourists")
    flagged = (
        bookings.join(sids, bookings["_idServicio"] == sids["_sid"], "left")
        .join(tids, bookings["_idTurista"] == tids["_tid"], "left")
        .select(
            "id", "_idServicio", "_idTurista", "estado",
            F.col("_sid").isNull().alias("unknown_service"),
            F.col("_tid").isNull().alias("unknown_tourist"),
        )
    )
    return flagged.filter(F.col("unknown_service") | F.col("unknown_tourist"))


# ---- one provider ------------------------------------------------------------

def _mine(services: DataFrame, p: int) -> DataFrame:
    return services.filter(F.col("idProveedor") == F.lit(check_provider(p)))


def provider_dashboard(providers: DataFrame, services: DataFrame, p: int = 1) -> DataFrame:
    """Always one row: company name ('Sin nombre' without a provider row) and service counts.

    Services and provider rows of ``p`` go through one aggregate over their
    union, so the row exists even when both are empty.
    """
    check_provider(p)
    s = _mine(services, p).select(F.lit(True).alias("_svc"), "estado", F.lit(None).cast("string").alias("_name"))
    n = providers.filter(F.col("idProveedor") == F.lit(p)).select(
        F.lit(False).alias("_svc"), F.lit(None).cast("int").alias("estado"), F.col("nombre_empresa").alias("_name")
    )
    agg = s.unionByName(n).agg(
        F.count_if(~F.col("_svc")).alias("_rows"),
        F.min("_name").alias("_min_name"),
        F.count_if(F.col("_svc")).alias("total_servicios"),
        F.count_if(F.col("_svc") & (F.col("estado") == 1)).alias("activos"),
        F.count_if(F.col("_svc") & (F.col("estado") == 0)).alias("inactivos"),
    )
    return agg.select(
        F.when(F.col("_rows") == 0, F.lit("Sin nombre")).otherwise(F.col("_min_name")).alias("nombre_empresa"),
        "total_servicios", "activos", "inactivos",
    )


def provider_service_count(services: DataFrame, p: int = 1) -> DataFrame:
    return _mine(services, p).agg(_n("total_servicios"))


def provider_service_list(services: DataFrame, p: int = 1) -> DataFrame:
    return _mine(services, p).select("id", "serviceName", "estado")


def _booked(bookings: DataFrame, services: DataFrame, p: int) -> DataFrame:
    """(booking, service of p) pairs; NULL references never match."""
    s = _mine(services, p).select(F.col("serviceid").alias("_sid"), "serviceName")
    return bookings.join(s, bookings["_idServicio"] == s["_sid"])


def provider_booking_count(bookings: DataFrame, services: DataFrame, p: int = 1) -> DataFrame:
    return _booked(bookings, services, p).agg(_n("total_reservas"))


def provider_bookings_by_service(bookings: DataFrame, services: DataFrame, p: int = 1) -> DataFrame:
    counted = _booked(bookings, services, p).groupBy("serviceName").agg(_n("total_reservas"))
    return _top(counted, "total_reservas", "serviceName", None)


def provider_bookings_by_status(bookings: DataFrame, services: DataFrame, p: int = 1) -> DataFrame:
    return _booked(bookings, services, p).groupBy("estado").agg(_n("total"))


def _guests_by(bookings: DataFrame, services: DataFrame, tourists: DataFrame, p: int, attr: str) -> DataFrame:
    """(booking, service, tourist) triples of p counted per tourist attribute.

    The provider's bookings are counted per tourist, and each row of a tourist's profile adds that
    count: repeated profiles multiply, as in a plain triple join, and only the few tourists of one
    provider are looked at.
    """
    per_tourist = _booked(bookings, services, p).groupBy("_idTurista").agg(_n("_b"))
    joined = tourists.select("idTurista", attr).join(per_tourist, F.col("idTurista") == F.col("_idTurista"))
    return joined.groupBy(attr).agg(F.sum("_b").cast("bigint").alias("total"))


def provider_bookings_by_gender(bookings, services, tourists, p: int = 1) -> DataFrame:
    return _guests_by(bookings, services, tourists, p, "genero")


def provider_bookings_by_country(bookings, services, tourists, p: int = 1) -> DataFrame:
    return _guests_by(bookings, services, tourists, p, "pais")


def provider_bookings_by_marital_status(bookings, services, tourists, p: int = 1) -> DataFrame:
    return _top(_guests_by(bookings, services, tourists, p, "estadoCivil"), "total", "estadoCivil", None)


# ---- every provider at once --------------------------------------------------

def _provider_services(services: DataFrame) -> DataFrame:
    return services.filter(F.col("idProveedor").isNotNull() & (F.col("idProveedor") != 0))


def provider_dashboards_all(providers: DataFrame, services: DataFrame) -> DataFrame:
    """The provider dashboard of every provider number found in services or providers."""
    s = _provider_services(services).select(
        "idProveedor", F.lit(True).alias("_svc"), "estado", F.lit(None).cast("string").alias("_name")
    )
    n = providers.filter(F.col("idProveedor").isNotNull() & (F.col("idProveedor") != 0)).select(
        "idProveedor", F.lit(False).alias("_svc"), F.lit(None).cast("int").alias("estado"),
        F.col("nombre_empresa").alias("_name"),
    )
    agg = s.unionByName(n).groupBy("idProveedor").agg(
        F.count_if(~F.col("_svc")).alias("_rows"),
        F.min("_name").alias("_min_name"),
        F.count_if(F.col("_svc")).alias("total_servicios"),
        F.count_if(F.col("_svc") & (F.col("estado") == 1)).alias("activos"),
        F.count_if(F.col("_svc") & (F.col("estado") == 0)).alias("inactivos"),
    )
    return agg.select(
        "idProveedor",
        F.when(F.col("_rows") == 0, F.lit("Sin nombre")).otherwise(F.col("_min_name")).alias("nombre_empresa"),
        "total_servicios", "activos", "inactivos",
    )


def _bookings_per(bookings: DataFrame, *cols: str) -> DataFrame:
    """Bookings counted per service and extra columns: one row per hot service, not millions."""
    return bookings.filter(F.col("_idServicio").isNotNull()).groupBy("_idServicio", *cols).agg(_n("_b"))


def provider_booking_counts_all(bookings: DataFrame, services: DataFrame) -> DataFrame:
    """Booked pairs per provider number; providers whose services have no bookings give 0."""
    b = _bookings_per(bookings)
    s = _provider_services(services).select("idProveedor", "serviceid")
    joined = s.join(b, s["serviceid"] == b["_idServicio"], "left")
    return joined.groupBy("idProveedor").agg(F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("total_reservas"))


def provider_bookings_by_service_all(bookings: DataFrame, services: DataFrame) -> DataFrame:
    b = _bookings_per(bookings)
    s = _provider_services(services).select("idProveedor", "serviceid", "serviceName")
    joined = s.join(b, s["serviceid"] == b["_idServicio"])
    return joined.groupBy("idProveedor", "serviceName").agg(F.sum("_b").cast("bigint").alias("total_reservas"))


def provider_bookings_by_status_all(bookings: DataFrame, services: DataFrame) -> DataFrame:
    b = _bookings_per(bookings, "estado")
    s = _provider_services(services).select("idProveedor", "serviceid")
    joined = s.join(b, s["serviceid"] == b["_idServicio"])
    return joined.groupBy("idProveedor", "estado").agg(F.sum("_b").cast("bigint").alias("total"))


def _guests_all_by(bookings: DataFrame, services: DataFrame, tourists: DataFrame, attr: str) -> DataFrame:
    b = _bookings_per(bookings.filter(F.col("_idTurista").isNotNull()), "_idTurista")
    s = _provider_services(services).select("idProveedor", "serviceid")
    per_tourist = (
        s.join(b, s["serviceid"] == b["_idServicio"])
        .groupBy("idProveedor", "_idTurista")
        .agg(F.sum("_b").alias("_b"))
    )
    t = tourists.filter(F.col("idTurista").isNotNull()).groupBy("idTurista", attr).agg(_n("_t"))
    joined = per_tourist.join(t, per_tourist["_idTurista"] == t["idTurista"])
    return joined.groupBy("idProveedor", attr).agg(F.sum(F.col("_b") * F.col("_t")).cast("bigint").alias("total"))


def provider_bookings_by_gender_all(bookings, services, tourists) -> DataFrame:
    return _guests_all_by(bookings, services, tourists, "genero")


def provider_bookings_by_country_all(bookings, services, tourists) -> DataFrame:
    return _guests_all_by(bookings, services, tourists, "pais")


def provider_bookings_by_marital_status_all(bookings, services, tourists) -> DataFrame:
    return _guests_all_by(bookings, services, tourists, "estadoCivil")


MARKETPLACE_REPORTS = (
    "admin_dashboard", "preferences_by_demographic", "interests_by_country", "providers_by_company",
    "tourist_count", "tourists_by_gender", "top_interests", "top_active_providers",
    "tourists_by_country", "bookings_with_service",
)

ALL_PROVIDER_REPORTS = (
    "provider_dashboards_all", "provider_booking_counts_all", "provider_bookings_by_service_all",
    "provider_bookings_by_status_all", "provider_bookings_by_gender_all", "provider_bookings_by_country_all",
    "provider_bookings_by_marital_status_all",
)

PROVIDER_REPORTS = (
    "provider_dashboard", "provider_service_count", "provider_service_list", "provider_booking_count",
    "provider_bookings_by_service", "provider_bookings_by_status", "provider_bookings_by_gender",
    "provider_bookings_by_country", "provider_bookings_by_marital_status",
)


def marketplace_report(name: str, t: dict[str, DataFrame]) -> DataFrame:
    """A whole-marketplace report by name over a dict of the six tables."""
    return {
        "admin_dashboard": lambda: admin_dashboard(t["services"]),
        "preferences_by_demographic": lambda: preferences_by_demographic(t["searches"]),
        "interests_by_country": lambda: interests_by_country(t["interests"]),
        "providers_by_company": lambda: providers_by_company(t["providers"]),
        "tourist_count": lambda: tourist_count(t["tourists"]),
        "tourists_by_gender": lambda: tourists_by_gender(t["tourists"]),
        "top_interests": lambda: top_interests(t["searches"]),
        "top_active_providers": lambda: top_active_providers(t["providers"], t["services"]),
        "tourists_by_country": lambda: tourists_by_country(t["tourists"]),
        "bookings_with_service": lambda: bookings_with_service(t["bookings"], t["services"]),
    }[name]()


def all_provider_report(name: str, t: dict[str, DataFrame]) -> DataFrame:
    """A report over all providers at once, by name."""
    b, s, tu = t["bookings"], t["services"], t["tourists"]
    return {
        "provider_dashboards_all": lambda: provider_dashboards_all(t["providers"], s),
        "provider_booking_counts_all": lambda: provider_booking_counts_all(b, s),
        "provider_bookings_by_service_all": lambda: provider_bookings_by_service_all(b, s),
        "provider_bookings_by_status_all": lambda: provider_bookings_by_status_all(b, s),
        "provider_bookings_by_gender_all": lambda: provider_bookings_by_gender_all(b, s, tu),
        "provider_bookings_by_country_all": lambda: provider_bookings_by_country_all(b, s, tu),
        "provider_bookings_by_marital_status_all": lambda: provider_bookings_by_marital_status_all(b, s, tu),
    }[name]()


def provider_report(name: str, t: dict[str, DataFrame], p: int = 1) -> DataFrame:
    """A one-provider report by name over a dict of the six tables."""
    b, s, tu, pr = t["bookings"], t["services"], t["tourists"], t["providers"]
    return {
        "provider_dashboard": lambda: provider_dashboard(pr, s, p),
        "provider_service_count": lambda: provider_service_count(s, p),
        "provider_service_list": lambda: provider_service_list(s, p),
        "provider_booking_count": lambda: provider_booking_count(b, s, p),
        "provider_bookings_by_service": lambda: provider_bookings_by_service(b, s, p),
        "provider_bookings_by_status": lambda: provider_bookings_by_status(b, s, p),
        "provider_bookings_by_gender": lambda: provider_bookings_by_gender(b, s, tu, p),
        "provider_bookings_by_country": lambda: provider_bookings_by_country(b, s, tu, p),
        "provider_bookings_by_marital_status": lambda: provider_bookings_by_marital_status(b, s, tu, p),
    }[name]()
