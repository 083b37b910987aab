"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds one Parquet file per table (``<name>.parquet``): the six
state tables and ``queue_messages``, the raw envelopes.  One-provider jobs
use provider 1 unless told otherwise.  Jobs that write (exports, ingest,
versions) write under a fresh folder in the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tourlake import schemas, session
from tourlake.functions import messages as M
from tourlake.operators import arrival as A
from tourlake.operators import normalize as N
from tourlake.operators import upsert as U
from tourlake.plans import export as X
from tourlake.plans import ingest as I
from tourlake.plans import insights as G
from tourlake.plans import reports as R
from tourlake.sources import tables as S
from tourlake.sources import versions as V
from tourlake.streaming import ingest as SI

PROVIDER = 1


def _tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return S.read_tables(spark, base)


def _parsed(spark: SparkSession, base: str, queues=None) -> DataFrame:
    return N.parse_envelopes(N.distinct_envelopes(S.read_envelopes(spark, base, queues)))


def _patches(spark: SparkSession, base: str, table: str) -> DataFrame:
    """A table's accepted messages, from a parse that is written once, for jobs that read them several times."""
    queues = [queue for queue, target in schemas.ROUTES.items() if target == table]
    return N.typed_patches(N.normalize_messages(I.parse_batch(S.read_envelopes(spark, base, queues))), table)


# ---- reports -----------------------------------------------------------------

def admin_dashboard(spark, base):
    """One row: 'Todos' with the counts of all, active and inactive services."""
    return R.admin_dashboard(S.read_table(spark, base, "services"))


def preferences_by_demographic(spark, base):
    """Service searches counted per gender, marital status and exact interest text."""
    return R.preferences_by_demographic(S.read_table(spark, base, "searches"))


def interests_by_country(spark, base):
    """Declared interest texts counted per country."""
    return R.interests_by_country(S.read_table(spark, base, "interests"))


def providers_by_company(spark, base):
    """Provider rows counted per company name."""
    return R.providers_by_company(S.read_table(spark, base, "providers"))


def tourist_count(spark, base):
    """Number of tourist rows (repeated profiles included)."""
    return R.tourist_count(S.read_table(spark, base, "tourists"))


def tourists_by_gender(spark, base):
    """Tourist rows counted per exact gender value."""
    return R.tourists_by_gender(S.read_table(spark, base, "tourists"))


def top_interests(spark, base):
    """The ten most frequent interest texts among searches, most frequent first."""
    return R.top_interests(S.read_table(spark, base, "searches"))


def top_active_providers(spark, base):
    """The five company names with the most active services, most first."""
    return R.top_active_providers(S.read_table(spark, base, "providers"), S.read_table(spark, base, "services"))


def tourists_by_country(spark, base):
    """Tourist rows per country as name/value pairs for a chart."""
    return R.tourists_by_country(S.read_table(spark, base, "tourists"))


def bookings_with_service(spark, base):
    """Every booking with its service name, NULL when the service is unknown."""
    return R.bookings_with_service(S.read_table(spark, base, "bookings"), S.read_table(spark, base, "services"))


def orphan_bookings(spark, base):
    """Bookings whose service or tourist is unknown, which provider reports lose."""
    t = _tables(spark, base)
    return R.orphan_bookings(t["bookings"], t["services"], t["tourists"])


def provider_dashboard(spark, base, p=PROVIDER):
    """Provider p's company name and counts of all, active and inactive services."""
    return R.provider_report("provider_dashboard", _tables(spark, base), p)


def provider_service_count(spark, base, p=PROVIDER):
    """Number of provider p's services, of any status."""
    return R.provider_report("provider_service_count", _tables(spark, base), p)


def provider_service_list(spark, base, p=PROVIDER):
    """Provider p's services with id, name and status."""
    return R.provider_report("provider_service_list", _tables(spark, base), p)


def provider_booking_count(spark, base, p=PROVIDER):
    """Number of bookings of provider p's services."""
    return R.provider_report("provider_booking_count", _tables(spark, base), p)


def provider_bookings_by_service(spark, base, p=PROVIDER):
    """Provider p's bookings per service name, most booked first."""
    return R.provider_report("provider_bookings_by_service", _tables(spark, base), p)


def provider_bookings_by_status(spark, base, p=PROVIDER):
    """Provider p's bookings per booking status."""
    return R.provider_report("provider_bookings_by_status", _tables(spark, base), p)


def provider_bookings_by_gender(spark, base, p=PROVIDER):
    """Provider p's bookings per gender of the booking tourist."""
    return R.provider_report("provider_bookings_by_gender", _tables(spark, base), p)


def provider_bookings_by_country(spark, base, p=PROVIDER):
    """Provider p's bookings per country of the booking tourist."""
    return R.provider_report("provider_bookings_by_country", _tables(spark, base), p)


def provider_bookings_by_marital_status(spark, base, p=PROVIDER):
    """Provider p's bookings per marital status of the tourist, most first."""
    return R.provider_report("provider_bookings_by_marital_status", _tables(spark, base), p)


def provider_dashboards_all(spark, base):
    """The provider dashboard of every provider number at once."""
    t = _tables(spark, base)
    return R.provider_dashboards_all(t["providers"], t["services"])


def provider_booking_counts_all(spark, base):
    """Booking counts of every provider's services, 0 for providers without bookings."""
    t = _tables(spark, base)
    return R.provider_booking_counts_all(t["bookings"], t["services"])


def provider_bookings_by_service_all(spark, base):
    """Bookings per provider and service name, for all providers."""
    t = _tables(spark, base)
    return R.provider_bookings_by_service_all(t["bookings"], t["services"])


def provider_bookings_by_status_all(spark, base):
    """Bookings per provider and booking status, for all providers."""
    t = _tables(spark, base)
    return R.provider_bookings_by_status_all(t["bookings"], t["services"])


def provider_bookings_by_gender_all(spark, base):
    """Bookings per provider and tourist gender, for all providers."""
    t = _tables(spark, base)
    return R.provider_bookings_by_gender_all(t["bookings"], t["services"], t["tourists"])


def provider_bookings_by_country_all(spark, base):
    """Bookings per provider and tourist country, for all providers."""
    t = _tables(spark, base)
    return R.provider_bookings_by_country_all(t["bookings"], t["services"], t["tourists"])


def provider_bookings_by_marital_status_all(spark, base):
    """Bookings per provider and tourist marital status, for all providers."""
    t = _tables(spark, base)
    return R.provider_bookings_by_marital_status_all(t["bookings"], t["services"], t["tourists"])


# ---- scans, sources and sinks ------------------------------------------------

def table_scan(spark, base):
    """The services table as stored, every row unchanged."""
    return S.table_scan(spark, base, "services")


def dedup_envelopes(spark, base):
    """One envelope per seq: replayed copies removed, bodies unchanged."""
    return N.distinct_envelopes(S.read_envelopes(spark, base))


def late_envelopes(spark, base):
    """Envelopes published more than an hour before some envelope that arrived earlier."""
    return A.late_envelopes(N.distinct_envelopes(S.read_envelopes(spark, base)))


def route_messages(spark, base):
    """Each envelope with the state table its queue feeds, NULL for other queues."""
    return N.route_messages(N.distinct_envelopes(S.read_envelopes(spark, base)))


def report_json(spark, base):
    """The tourists-per-gender report exported as JSON lines, read back as records."""
    path = session.new_folder(spark, "report-json")
    return X.report_json(spark, R.tourists_by_gender(S.read_table(spark, base, "tourists")), path)


def export_marketplace_reports(spark, base):
    """The ten marketplace reports written as JSON lines, one folder each, read back."""
    return X.export_marketplace_reports(spark, _tables(spark, base), session.new_folder(spark, "marketplace-reports"))


def export_provider_reports(spark, base, p=PROVIDER):
    """Provider p's nine reports written as JSON lines, one folder each, read back."""
    R.check_provider(p)
    return X.export_provider_reports(spark, _tables(spark, base), session.new_folder(spark, "provider-reports"), p)


# ---- message transforms ------------------------------------------------------

def decode_utf8(spark, base):
    """Each envelope's body decoded as strict UTF-8, with a validity flag."""
    env = N.distinct_envelopes(S.read_envelopes(spark, base))
    text = M.decode_utf8(F.col("body"))
    return env.select("seq", "queue", text.alias("text"), text.isNotNull().alias("valid"))


def _valid_utf8(spark, base) -> DataFrame:
    return N.keep_where(_parsed(spark, base), F.col("text").isNotNull())


def unwrap_json(spark, base):
    """Parse layers and JSON type of each valid-UTF-8 body."""
    return _valid_utf8(spark, base).select("seq", "queue", F.col("_u_layers").alias("layers"), F.col("_u_kind").alias("kind"))


def require_object(spark, base):
    """Whether each valid-UTF-8 body unwraps to a JSON object."""
    return _valid_utf8(spark, base).select("seq", "queue", (F.col("_u_kind") == "object").alias("is_object"))


def _objects(spark, base, queues) -> DataFrame:
    return N.keep_where(_parsed(spark, base, queues), F.col("_u_kind") == "object")


def _names(fields_sql: str) -> F.Column:
    return F.expr(f"transform({fields_sql}, f -> f.name)")


def _integer_field(fields_sql: str, name: str) -> F.Column:
    return F.expr(M.let(fields_sql, lambda fs: M.integer_field_sql(M.key_field_sql(fs, M._sql_str(name)))))


def flatten_user_id(spark, base):
    """Provider messages with a nested user id lifted to usuarios_id."""
    df = _objects(spark, base, [schemas.PROVIDER_QUEUE]).withColumn("_r", F.expr(M.flatten_user_id_sql("fields")))
    return df.select("seq", _integer_field("_r", "usuarios_id").alias("usuarios_id"), _names("_r").alias("fields"))


def flatten_preference_id(spark, base):
    """Preference messages with a nested preference id lifted to the top level."""
    df = _objects(spark, base, list(schemas.PREFERENCE_QUEUES)).withColumn("_r", F.expr(M.flatten_preference_id_sql("fields")))
    return df.select("seq", _integer_field("_r", "_idPreferencias").alias("_idPreferencias"), _names("_r").alias("fields"))


def rename_field(spark, base):
    """Tourist-preference messages with _idTuristaXPreferencia renamed."""
    df = _objects(spark, base, ["queue_turistaxpreferencia"]).withColumn("_r", F.expr(M.rename_field_sql("fields")))
    return df.select(
        "seq", _integer_field("_r", "_idTuristaXPreferencias").alias("_idTuristaXPreferencias"), _names("_r").alias("fields")
    )


def join_list_fields(spark, base):
    """Interest messages with list fields joined into comma text when intereses is a non-empty list."""
    df = _objects(spark, base, list(schemas.INTEREST_QUEUES)).withColumn("_r", F.expr(M.join_list_fields_sql("fields")))

    def text_of(name):
        return F.expr(M.let(M.key_field_sql("_r", M._sql_str(name)),
                            lambda f: f"CASE WHEN {f}.kind = 'string' THEN variant_get({f}.value, '$', 'string') END"))

    return df.select(
        "seq", text_of("intereses").alias("intereses"), text_of("pais").alias("pais"),
        F.expr(M.joins_lists_sql("fields")).alias("joined"),
    )


def drop_null_fields(spark, base):
    """Field names of each routed object message after dropping null fields."""
    df = _objects(spark, base, list(schemas.ROUTES))
    return df.select("seq", _names("clean").alias("fields"))


def detect_key(spark, base):
    """Each routed object message's upsert key field and its integer value."""
    df = _objects(spark, base, list(schemas.ROUTES))
    return df.select(
        "seq", "queue", F.col("key_field").alias("key_column"),
        "key_value",
    )


def project_to_schema(spark, base):
    """Accepted service messages as typed services columns."""
    return N.project_to_schema(_parsed(spark, base, ["queue_services"]), "services")


def normalize_messages(spark, base):
    """Accepted messages as (seq, target table, key column, patch of column texts)."""
    return N.normalize_messages(_parsed(spark, base))


def reject_messages(spark, base):
    """Envelopes that cannot be applied, with the first reason that applies."""
    return N.reject_messages(_parsed(spark, base))


def reject_summary(spark, base):
    """Rejected envelopes counted per queue and reason."""
    return N.reject_summary(_parsed(spark, base))


def key_column_profile(spark, base):
    """Accepted messages counted per queue and detected key field."""
    return N.key_column_profile(_parsed(spark, base))


def upsert_runs(spark, base):
    """Each table's keyed messages cut into runs of one key column, in seq order."""
    accepted = N.normalize_messages(I.parse_batch(S.read_envelopes(spark, base, list(schemas.ROUTES))))
    accepted = accepted.filter(F.col("key_column").isNotNull())
    return U.upsert_runs(accepted)


# ---- upserts on bookings -----------------------------------------------------

def _booking_patches(spark, base) -> DataFrame:
    return _patches(spark, base, "bookings")


def _id_keyed_bookings(spark, base) -> DataFrame:
    return _booking_patches(spark, base).filter(F.col("key_column") == "id")


def match_existing(spark, base):
    """For each keyed booking message, whether its key value is already in the table."""
    cols = schemas.column_names("bookings")
    keyed = _booking_patches(spark, base).filter(F.col("key_column").isNotNull())
    return U.match_existing(S.read_table(spark, base, "bookings"), keyed, cols)


def partial_update(spark, base):
    """Bookings with id-keyed messages folded and applied to matching rows."""
    cols = schemas.column_names("bookings")
    patches = _id_keyed_bookings(spark, base)
    folded = U.fold_patches(patches, "id", cols)
    return U.partial_update(S.read_table(spark, base, "bookings"), folded, "id", cols)


def insert_missing(spark, base):
    """Rows that id-keyed booking messages create because their id is new."""
    cols = schemas.column_names("bookings")
    patches = _id_keyed_bookings(spark, base)
    folded = U.fold_patches(patches, "id", cols)
    return U.insert_missing(S.read_table(spark, base, "bookings"), folded, "id", cols)


def ordered_upsert(spark, base):
    """Bookings after all id-keyed messages: matching rows updated, new ids inserted."""
    cols = schemas.column_names("bookings")
    return U.ordered_upsert(S.read_table(spark, base, "bookings"), _id_keyed_bookings(spark, base), "id", cols)


def dynamic_key_upsert(spark, base):
    """Bookings after every accepted booking message, each on its own detected key."""
    return U.apply_messages(S.read_tables(spark, base, ["bookings"]), {"bookings": _booking_patches(spark, base)})["bookings"]


def append_keyless(spark, base):
    """Append every accepted tourist-profile message to a stored copy of the tourists table."""
    path = session.new_folder(spark, "tourists")
    S.read_table(spark, base, "tourists").write.parquet(path)
    patches = _patches(spark, base, "tourists")
    patches.filter(F.col("key_column").isNull()).select(*schemas.column_names("tourists")).write.mode("append").parquet(path)
    return spark.read.schema(schemas.TOURISTS).parquet(path)


def upsert_sink(spark, base):
    """Final services table written as a complete version, then read back from the newest version."""
    root = session.new_folder(spark, "state")
    patches = _patches(spark, base, "services")
    merged = U.apply_messages(S.read_tables(spark, base, ["services"]), {"services": patches})["services"]
    V.write_version(merged, root, "services", 0)
    return V.read_version(spark, root, "services", schemas.SERVICES)


# ---- ingest --------------------------------------------------------------------

def batch_ingest(spark, base):
    """Backfill all envelopes into the six tables; the final rows as (target, JSON row)."""
    return I.tables_as_rows(
        I.batch_ingest(spark, _tables(spark, base), S.read_envelopes(spark, base), session.new_folder(spark, "state")))


def declared_key_ingest(spark, base):
    """Backfill with each table's declared key instead of the detected one."""
    return I.tables_as_rows(I.batch_ingest(
        spark, _tables(spark, base), S.read_envelopes(spark, base), session.new_folder(spark, "state"),
        schemas.DECLARED_KEYS))


def stream_ingest(spark, base, source: str | None = None, **kwargs):
    """Stream the envelope file(s) through the ingest, store the final tables and return them as rows."""
    work = session.new_folder(spark, "stream")
    start = _tables(spark, base)
    SI.run_ingest(spark, source or S.table_path(base, "queue_messages"), start, f"{work}/state", f"{work}/checkpoint", **kwargs)
    return I.tables_as_rows(SI.merge(spark, f"{work}/state", start))


def _live(spark, base, name, tables, report, order_by=None):
    """Stream the envelopes, refresh ``report`` after every micro-batch, return the newest result."""
    work = session.new_folder(spark, "live")
    start = S.read_tables(spark, base, tables)
    SI.run_ingest(spark, S.table_path(base, "queue_messages"), start, f"{work}/state", f"{work}/checkpoint",
                  live={name: SI.LiveReport(tables, report)})
    out = SI.live_result(spark, f"{work}/state", name)
    if order_by is not None:
        count_col, key = order_by
        out = out.orderBy(F.desc(count_col), F.asc_nulls_last(key))
    return out


def live_admin_dashboard(spark, base):
    """The marketplace service counts, refreshed after every streamed micro-batch."""
    return _live(spark, base, "admin_dashboard", ("services",), lambda t: R.admin_dashboard(t["services"]))


def live_top_interests(spark, base):
    """The ten most frequent interest texts, refreshed after every micro-batch."""
    return _live(spark, base, "top_interests", ("searches",), lambda t: R.top_interests(t["searches"]), ("total", "intereses"))


def live_top_active_providers(spark, base):
    """The five companies with most active services, refreshed after every micro-batch."""
    return _live(spark, base, "top_active_providers", ("providers", "services"),
                 lambda t: R.top_active_providers(t["providers"], t["services"]), ("total", "nombre_empresa"))


def live_provider_dashboard(spark, base, p=PROVIDER):
    """Provider p's dashboard, refreshed after every micro-batch."""
    return _live(spark, base, "provider_dashboard", ("providers", "services"),
                 lambda t: R.provider_dashboard(t["providers"], t["services"], p))


# ---- what an ingest leads to ---------------------------------------------------

def reports_from_ingest(spark, base):
    """Backfill all envelopes, store the final tables, and compute the marketplace's reports from what was stored."""
    return X.reports_of_state(
        I.batch_ingest(spark, _tables(spark, base), S.read_envelopes(spark, base), session.new_folder(spark, "state")))


def table_changes(spark, base):
    """The rows that a backfill removes, changes or adds, stored as a table of their own."""
    start, root = _tables(spark, base), session.new_folder(spark, "state")
    changes = I.table_changes(start, I.batch_ingest(spark, start, S.read_envelopes(spark, base), root))
    V.write_version(changes, root, "_changes", 0)
    return V.read_version(spark, root, "_changes", changes.schema)


def tourist_profiles(spark, base):
    """One current profile for each tourist; the profiles are also stored as a tourists table for the reports."""
    root = session.new_folder(spark, "profiles")
    V.write_version(I.tourist_profiles(S.read_table(spark, base, "tourists"), _patches(spark, base, "tourists")), root, "merged", 0)
    merged = V.read_version(spark, root, "merged", None)
    V.write_version(merged.select(*schemas.column_names("tourists")), root, "tourists", 0)
    return merged


# ---- insights ------------------------------------------------------------------

def co_booked_services(spark, base, k=10):
    """For every booked service, the active services that most often share its tourists."""
    return G.co_booked_services(S.read_table(spark, base, "bookings"), S.read_table(spark, base, "services"), k)


def label_variants(spark, base):
    """Spellings of names and categories that split one group into several in the reports."""
    return G.label_variants(_tables(spark, base))


def interest_pairs(spark, base):
    """Interests that travellers name together, and how much more often than chance."""
    return G.interest_pairs(S.read_table(spark, base, "searches"), S.read_table(spark, base, "interests"))


def interest_supply(spark, base):
    """How many travellers want each interest, beside the active services that offer it and their bookings."""
    return G.interest_supply(*(S.read_table(spark, base, name) for name in ("searches", "interests", "services", "bookings")))


def booking_status_changes(spark, base):
    """How often bookings moved from one status to another, by declared key."""
    return G.booking_status_changes(S.read_table(spark, base, "bookings"), _patches(spark, base, "bookings"))


def interest_trends(spark, base, source: str | None = None, max_files_per_trigger: int | None = None):
    """Stream the envelopes, keep each micro-batch's accepted searches, and count their interests by week."""
    root, checkpoint = session.new_folder(spark, "trends"), session.new_folder(spark, "trends-checkpoint")
    queues = [queue for queue, target in schemas.ROUTES.items() if target == "searches"]

    def keep_searches(batch: DataFrame, batch_id: int) -> None:
        envelopes = N.distinct_envelopes(batch.where(F.col("queue").isin(queues)))
        parsed = N.keep_where(N.parse_envelopes(envelopes), F.col("reason").isNull())
        V.write_version(parsed.select("seq", "published_at", F.col("patch")["intereses"].alias("intereses")), root, "searches", batch_id)

    stream = SI.envelope_stream(spark, source or S.table_path(base, "queue_messages"), max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(keep_searches).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    kept = V.read_all_versions(spark, root, "searches", "seq long, published_at timestamp, intereses string")
    return G.interest_trends(kept.dropDuplicates(["seq"]))
