"""Table schemas, the envelope schema and the queue routes."""

from __future__ import annotations

from pyspark.sql import types as T

PROVIDERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("idProveedor", T.LongType()),
    T.StructField("nombre_empresa", T.StringType()),
    T.StructField("usuarios_id", T.LongType()),
])

SERVICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("serviceid", T.LongType()),
    T.StructField("serviceName", T.StringType()),
    T.StructField("idProveedor", T.LongType()),
    T.StructField("estado", T.IntegerType()),
])

TOURISTS = T.StructType([
    T.StructField("idTurista", T.LongType()),
    T.StructField("genero", T.StringType()),
    T.StructField("pais", T.StringType()),
    T.StructField("estadoCivil", T.StringType()),
])

BOOKINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("_idServicio", T.LongType()),
    T.StructField("_idTurista", T.LongType()),
    T.StructField("estado", T.StringType()),
])

SEARCHES = T.StructType([
    T.StructField("genero", T.StringType()),
    T.StructField("estadoCivil", T.StringType()),
    T.StructField("intereses", T.StringType()),
])

INTERESTS = T.StructType([
    T.StructField("pais", T.StringType()),
    T.StructField("intereses", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "providers": PROVIDERS,
    "services": SERVICES,
    "tourists": TOURISTS,
    "bookings": BOOKINGS,
    "searches": SEARCHES,
    "interests": INTERESTS,
}

ENVELOPE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("queue", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("reason", T.StringType()),
])

# Queue name -> state table it feeds. Names compare exactly.
ROUTES: dict[str, str] = {
    "queue_services": "services",
    "queue_reservas": "bookings",
    "queue_proveedor": "providers",
    "queue_turist": "tourists",
    "my_queue_turistxpreferences_estadocivil": "searches",
    "my_queue_turistxpreferences": "interests",
}

# Queues whose preference rules exist but which feed no table.
PREFERENCE_QUEUES = ("queue_servicioxpreferencia", "queue_turistaxpreferencia")
INTEREST_QUEUES = ("my_queue_turistxpreferences_estadocivil", "my_queue_turistxpreferences")
PROVIDER_QUEUE = "queue_proveedor"

# Lower-cased field names that can serve as a message's upsert key, in no
# particular priority: the first one present in the message wins.
KEY_CANDIDATES = ("serviceid", "id", "_id", "idproveedor", "_idturista", "_idservicio")

# Upsert key per table when keys are declared rather than detected.
DECLARED_KEYS: dict[str, str | None] = {
    "providers": "id",
    "services": "serviceid",
    "bookings": "id",
    "tourists": "idTurista",
    "searches": None,
    "interests": None,
}

# Reject reasons, in the order they are checked.
REASONS = (
    "unknown_queue",
    "invalid_utf8",
    "malformed_json",
    "not_an_object",
    "non_scalar_field",
    "unknown_field",
    "bad_value",
)


def column_names(table: str) -> list[str]:
    return [f.name for f in TABLES[table].fields]


def key_columns(table: str) -> list[str]:
    """Columns of a table that a detected key can name."""
    return [c for c in column_names(table) if c.lower() in KEY_CANDIDATES]


def value_kind(table: str, column: str) -> str:
    """How a JSON value is checked and stored for a column: long, int, int_or_bool or string."""
    dtype = TABLES[table][column].dataType
    if isinstance(dtype, T.StringType):
        return "string"
    if isinstance(dtype, T.IntegerType):
        return "int_or_bool" if (table, column) == ("services", "estado") else "int"
    return "long"
