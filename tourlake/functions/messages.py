"""Column-level message functions, all built from Spark SQL expressions.

A message travels as an ordered array of ``struct<name string, value variant>``:
Variant keeps JSON types, and the array keeps the field order of the text,
which decides the upsert key.  Every function here is a projection, so it runs
the same way in batch and in Structured Streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tourlake import schemas

MAX_PARSES = 5


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_array(values) -> str:
    return "array(" + ", ".join(_sql_str(v) for v in values) + ")"


def _sql_map(pairs) -> str:
    return "map(" + ", ".join(f"{_sql_str(k)}, {_sql_str(v)}" for k, v in pairs) + ")"


def route_expr(queue: str = "queue") -> Column:
    """Target table of a queue name, NULL for queues that feed no table."""
    return F.expr(f"{_sql_map(schemas.ROUTES.items())}[{queue}]")


def decode_utf8(body: Column) -> Column:
    """Strict UTF-8 decoding: the text, or NULL when the bytes are not well-formed UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


_names = iter(range(10**9))


def _var(stem: str) -> str:
    """A fresh lambda variable name, so nested lambdas never shadow each other."""
    return f"{stem}{next(_names)}"


def let(value_sql: str, body) -> str:
    """Evaluate ``value_sql`` once and bind it to a lambda variable for ``body(var)``.

    The optimizer inlines column definitions into their users; binding each
    input once keeps every definition linear in size however deep the chain.
    """
    v = _var("x")
    return f"get(transform(array({value_sql}), {v} -> {body(v)}), 0)"


def parse_strict_sql(text_sql: str) -> str:
    """SQL for the variant of exactly one JSON value in ``text_sql``, NULL otherwise.

    Spark's parser stops after the first complete value, so trailing text is
    detected by parsing the text wrapped as ``[t]`` (one element expected) and
    as ``[t,0]`` (two elements expected): any leftover after the first value
    either closes the array early or adds elements.  Duplicate member names,
    NaN, single quotes and other non-standard forms are refused by the parser.
    """
    def body(t):
        def inner(w):
            two = f"try_parse_json(concat('[', {t}, ',0]'))"
            # Leftover text can only close the array early if it holds a ']'.
            closes_early = f"(instr({t}, ']') > 0 AND coalesce(array_size(try_cast({two} AS ARRAY<VARIANT>)), 0) != 2)"
            return (
                f"CASE WHEN array_size(try_cast({w} AS ARRAY<VARIANT>)) = 1 "
                f"AND NOT {closes_early} "
                f"THEN variant_get({w}, '$[0]') END"
            )
        return let(f"try_parse_json(concat('[', {t}, ']'))", inner)
    return let(text_sql, body)


def kind_sql(v: str) -> str:
    """JSON type of a variant: null, object, array, string, boolean, integer (64-bit) or number."""
    def body(x):
        def typed(t):
            return (
                f"CASE WHEN {t} LIKE 'OBJECT%' THEN 'object' "
                f"WHEN {t} LIKE 'ARRAY%' THEN 'array' "
                f"WHEN {t} = 'STRING' THEN 'string' "
                f"WHEN {t} = 'BOOLEAN' THEN 'boolean' "
                f"WHEN {t} = 'BIGINT' THEN 'integer' "
                f"ELSE 'number' END"
            )
        return (
            f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN is_variant_null({x}) THEN 'null' "
            f"ELSE {let(f'schema_of_variant({x})', typed)} END"
        )
    return let(v, body)


def _is_string(v: str) -> str:
    return f"coalesce(schema_of_variant({v}) = 'STRING', false)"


def unwrap_sql(text_sql: str) -> str:
    """Parse text as JSON, parsing again while the result is a JSON string.

    At most five parses in all; the first text that is not valid JSON stops
    the loop.  The result is a struct of ``layers`` (successful parses, 0 to 5),
    ``text`` (the text that gave the last result, or the input when nothing
    parsed) and ``value`` (the last result as a variant).
    """
    def result(layers, t, v):
        return f"named_struct('layers', {layers}, 'text', {t}, 'value', {v})"

    def level(k, prev_t, prev_v):
        # Try parse number k on the string held by prev_v.
        def with_text(t):
            def with_value(v):
                go_on = f"{_is_string(v)} AND {k} < {MAX_PARSES}"
                deeper = level(k + 1, t, v) if k < MAX_PARSES else result(k, t, v)
                return (
                    f"CASE WHEN {v} IS NULL THEN {result(k - 1, prev_t, prev_v)} "
                    f"WHEN {go_on} THEN {deeper} "
                    f"ELSE {result(k, t, v)} END"
                )
            return let(parse_strict_sql(t), with_value)
        return let(f"variant_get({prev_v}, '$', 'string')", with_text)

    def first(t):
        def with_value(v):
            return (
                f"CASE WHEN {v} IS NULL THEN {result(0, t, 'CAST(NULL AS VARIANT)')} "
                f"WHEN {_is_string(v)} THEN {level(2, t, v)} "
                f"ELSE {result(1, t, v)} END"
            )
        return let(parse_strict_sql(t), with_value)

    return let(text_sql, first)


def unwrap_json(df: DataFrame, text_col: str, prefix: str = "_u") -> DataFrame:
    """Add ``{prefix}_layers``, ``{prefix}_kind``, ``{prefix}_text`` and ``{prefix}_value``.

    ``kind`` is the type of the last result, or 'invalid' when nothing parsed.
    """
    p = prefix
    out = df.withColumn(p, F.expr(unwrap_sql(text_col)))
    out = out.select(
        "*",
        F.col(f"{p}.layers").cast("int").alias(f"{p}_layers"),
        F.col(f"{p}.text").alias(f"{p}_text"),
        F.col(f"{p}.value").alias(f"{p}_value"),
    ).drop(p)
    return out.withColumn(
        f"{p}_kind",
        F.expr(
            f"CASE WHEN {p}_layers = 0 THEN 'invalid' "
            f"ELSE replace({kind_sql(f'{p}_value')}, 'integer', 'number') END"
        ),
    )


def ordered_fields(text: str, value: str) -> Column:
    """Top-level fields of a JSON object as an array of (name, value) in text order.

    Variant sorts object keys, so the order comes from ``json_object_keys`` on
    the text; values come from the variant cast to a map.
    """
    k = _var("k")

    def field(v):
        return f"named_struct('name', {k}, 'value', {v}, 'kind', {kind_sql(v)})"

    return F.expr(
        let(
            f"try_cast({value} AS MAP<STRING, VARIANT>)",
            lambda m: f"transform(json_object_keys({text}), {k} -> {let(f'{m}[{k}]', field)})",
        )
    )


# ---- operations on the ordered field array (SQL lambdas) -------------------
# Each helper below may reference its ``fields`` argument several times, so it
# must be given a lambda variable (see ``let``), never a larger expression.

def _get_field(fs: str, name: str) -> str:
    f = _var("f")
    return f"try_element_at(filter({fs}, {f} -> {f}.name = {_sql_str(name)}), 1)"


def _get(fs: str, name: str) -> str:
    return f"{_get_field(fs, name)}.value"


def _kind(fs: str, name: str) -> str:
    return f"{_get_field(fs, name)}.kind"


def _has(fs: str, name: str) -> str:
    f = _var("f")
    return f"exists({fs}, {f} -> {f}.name = {_sql_str(name)})"


def _remove(fs: str, name: str) -> str:
    f = _var("f")
    return f"filter({fs}, {f} -> {f}.name != {_sql_str(name)})"


def _set(fs: str, name: str, value: str, kind: str) -> str:
    """Set a field (value and its kind): replaced in place when present, else appended last."""
    n = _sql_str(name)
    f = _var("f")
    return (
        f"CASE WHEN {_has(fs, name)} "
        f"THEN transform({fs}, {f} -> CASE WHEN {f}.name = {n} "
        f"THEN named_struct('name', {f}.name, 'value', {value}, 'kind', {kind}) ELSE {f} END) "
        f"ELSE concat({fs}, array(named_struct('name', {n}, 'value', {value}, 'kind', {kind}))) END"
    )


def _is_object(kind: str) -> str:
    return f"coalesce({kind} = 'object', false)"


def _is_array(kind: str) -> str:
    return f"coalesce({kind} = 'array', false)"


def flatten_user_id_sql(fields: str) -> str:
    """If ``usuarios`` is an object, copy its non-null ``id`` over ``usuarios_id``; drop ``usuarios``."""
    def body(fs):
        def with_user(u):
            def with_id(uid):
                kept = (
                    f"CASE WHEN {uid} IS NOT NULL AND NOT is_variant_null({uid}) "
                    f"THEN {_set(fs, 'usuarios_id', uid, kind_sql(uid))} ELSE {fs} END"
                )
                return let(kept, lambda k: _remove(k, "usuarios"))
            def with_map(m):
                return let(f"{m}['id']", with_id)
            flattened = let(f"try_cast({u}.value AS MAP<STRING, VARIANT>)", with_map)
            return f"CASE WHEN {_is_object(u + '.kind')} THEN {flattened} ELSE {fs} END"
        return let(_get_field(fs, "usuarios"), with_user)
    return let(fields, body)


def flatten_preference_id_sql(fields: str) -> str:
    """If ``preferencia`` is an object, lift its ``_idPreferencias`` (even null); drop ``preferencia``."""
    def body(fs):
        def with_pref(pref):
            def with_map(pm):
                def lift(nested):
                    return _set(fs, "_idPreferencias", nested, kind_sql(nested))
                nested = f"{pm}['_idPreferencias']"
                lifted = (
                    f"CASE WHEN map_contains_key({pm}, '_idPreferencias') "
                    f"THEN {let(nested, lift)} ELSE {fs} END"
                )
                return let(lifted, lambda k: _remove(k, "preferencia"))
            cast = f"try_cast({pref}.value AS MAP<STRING, VARIANT>)"
            return f"CASE WHEN {_is_object(pref + '.kind')} THEN {let(cast, with_map)} ELSE {fs} END"
        return let(_get_field(fs, "preferencia"), with_pref)
    return let(fields, body)


def rename_field_sql(fields: str, old: str = "_idTuristaXPreferencia", new: str = "_idTuristaXPreferencias") -> str:
    """Move the value of ``old`` (null included) to ``new``, replacing any value there."""
    def body(fs):
        def moved(f):
            return let(_remove(fs, old), lambda rest: _set(rest, new, f"{f}.value", f"{f}.kind"))
        return f"CASE WHEN {_has(fs, old)} THEN {let(_get_field(fs, old), moved)} ELSE {fs} END"
    return let(fields, body)


def element_text_sql(e: str, written: str) -> str:
    """Text of one list element as the joined list spells it: None, True, False, strings as is.

    ``written`` is the element as the message has it. Integers too long for any number type keep their digits.
    """
    return (
        f"CASE WHEN is_variant_null({e}) THEN 'None' "
        f"WHEN schema_of_variant({e}) = 'BOOLEAN' THEN "
        f"CASE WHEN variant_get({e}, '$', 'boolean') THEN 'True' ELSE 'False' END "
        f"WHEN schema_of_variant({e}) = 'STRING' THEN variant_get({e}, '$', 'string') "
        f"WHEN schema_of_variant({e}) = 'DOUBLE' AND {written} RLIKE '^-?[0-9]+$' THEN {written} "
        f"ELSE to_json({e}) END"
    )


def joins_lists_sql(fields: str) -> str:
    """True when ``intereses`` is a non-empty array, which turns list joining on."""
    def body(i):
        return f"coalesce({_is_array(i + '.kind')} AND array_size(try_cast({i}.value AS ARRAY<VARIANT>)) > 0, false)"
    return let(fields, lambda fs: let(_get_field(fs, "intereses"), body))


def join_list_fields_sql(fields: str, text: str = "_u_text") -> str:
    """When ``intereses`` is a non-empty array, every array field becomes comma-joined text.

    ``text`` is the JSON text that the fields come from.
    """
    def body(fs):
        f, e, i = _var("f"), _var("e"), _var("i")
        written = f"get(from_json(from_json({text}, 'map<string, string>')[{f}.name], 'array<string>'), {i})"
        joined = (
            f"transform({fs}, {f} -> CASE WHEN {_is_array(f + '.kind')} THEN named_struct('name', {f}.name, 'value', "
            f"CAST(array_join(transform(try_cast({f}.value AS ARRAY<VARIANT>), ({e}, {i}) -> {element_text_sql(e, written)}), ',') AS VARIANT), "
            f"'kind', 'string') "
            f"ELSE {f} END)"
        )
        return f"CASE WHEN {joins_lists_sql(fs)} THEN {joined} ELSE {fs} END"
    return let(fields, body)


def queue_rules_sql(fields: str, queue: str = "queue") -> str:
    """Apply the per-queue reshaping rules, in the order the rules are defined."""
    prefs = ", ".join(_sql_str(q) for q in schemas.PREFERENCE_QUEUES)
    interest = ", ".join(_sql_str(q) for q in schemas.INTEREST_QUEUES)

    def body(fs):
        pref_then_rename = (
            f"CASE WHEN {queue} = 'queue_turistaxpreferencia' "
            f"THEN {rename_field_sql(flatten_preference_id_sql(fs))} "
            f"ELSE {flatten_preference_id_sql(fs)} END"
        )
        return (
            f"CASE WHEN {queue} = {_sql_str(schemas.PROVIDER_QUEUE)} THEN {flatten_user_id_sql(fs)} "
            f"WHEN {queue} IN ({interest}) THEN {join_list_fields_sql(fs)} "
            f"WHEN {queue} IN ({prefs}) THEN {pref_then_rename} "
            f"ELSE {fs} END"
        )
    return let(fields, body)


def drop_null_fields_sql(fields: str) -> str:
    """Remove top-level fields whose value is JSON null."""
    f = _var("f")
    return f"filter({fields}, {f} -> {f}.kind != 'null')"


def detect_key_sql(fields: str) -> str:
    """Name of the first field, in message order, whose lower-cased name is a key candidate."""
    f = _var("f")
    cands = ", ".join(_sql_str(c) for c in schemas.KEY_CANDIDATES)
    return f"try_element_at(filter({fields}, {f} -> lower({f}.name) IN ({cands})), 1).name"


def integer_sql(v: str) -> str:
    """A JSON integer in the 64-bit range as bigint, NULL for anything else."""
    return let(v, lambda x: f"CASE WHEN schema_of_variant({x}) = 'BIGINT' THEN variant_get({x}, '$', 'bigint') END")


def integer_field_sql(field: str) -> str:
    """The value of a field struct as bigint when it is a JSON integer, else NULL."""
    return let(field, lambda f: f"CASE WHEN {f}.kind = 'integer' THEN variant_get({f}.value, '$', 'bigint') END")


def key_field_sql(fields: str, name_sql: str) -> str:
    """The field struct named ``name_sql`` (a SQL expression), or NULL."""
    f = _var("f")
    return f"try_element_at(filter({fields}, {f} -> {f}.name = {name_sql}), 1)"


def field_value_sql(fields: str, name_sql: str) -> str:
    f = _var("f")
    return f"try_element_at(filter({fields}, {f} -> {f}.name = {name_sql}), 1).value"


# ---- matching fields to table columns ---------------------------------------

def _column_lookup() -> tuple[str, str, str]:
    lower_cols = []
    names = []
    kinds = []
    for table, st in schemas.TABLES.items():
        lower_cols.append((table, [c.lower() for c in st.fieldNames()]))
        for c in st.fieldNames():
            names.append((f"{table}.{c.lower()}", c))
            kinds.append((f"{table}.{c.lower()}", schemas.value_kind(table, c)))
    cols_map = "map(" + ", ".join(f"{_sql_str(t)}, {_sql_array(cs)}" for t, cs in lower_cols) + ")"
    return cols_map, _sql_map(names), _sql_map(kinds)


COLUMNS_BY_TABLE, COLUMN_NAME, COLUMN_KIND = _column_lookup()


def column_name_sql(target: str, field_name: str) -> str:
    """Table spelling of the column a field name matches, ignoring case."""
    return f"{COLUMN_NAME}[concat({target}, '.', lower({field_name}))]"


def fits_sql(target: str, f: str) -> str:
    """Whether field ``f`` (struct of name and value) fits the type of its column."""
    kind = f"{COLUMN_KIND}[concat({target}, '.', lower({f}.name))]"
    k = f"{f}.kind"
    int32 = f"({k} = 'integer' AND variant_get({f}.value, '$', 'bigint') BETWEEN -2147483648 AND 2147483647)"
    return (
        f"CASE {kind} WHEN 'string' THEN {k} = 'string' "
        f"WHEN 'long' THEN {k} = 'integer' "
        f"WHEN 'int' THEN {int32} "
        f"WHEN 'int_or_bool' THEN ({int32} OR {k} = 'boolean') "
        f"ELSE false END"
    )


def value_text_sql(f: str) -> str:
    """A checked field value as text: integers in decimal, strings as is, booleans as 1 and 0."""
    k = f"{f}.kind"
    return (
        f"CASE WHEN {k} = 'string' THEN variant_get({f}.value, '$', 'string') "
        f"WHEN {k} = 'boolean' THEN CASE WHEN variant_get({f}.value, '$', 'boolean') THEN '1' ELSE '0' END "
        f"ELSE CAST(variant_get({f}.value, '$', 'bigint') AS STRING) END"
    )


def reason_after_rules_sql(fields: str, target: str) -> str:
    """Reject reason found after the queue rules and null dropping, NULL when the fields fit."""
    def body(fs):
        non_scalar = f"exists({fs}, f -> f.kind IN ('object', 'array'))"
        unknown = (
            f"(exists({fs}, f -> NOT array_contains({COLUMNS_BY_TABLE}[{target}], lower(f.name))) "
            f"OR size(array_distinct(transform({fs}, f -> lower(f.name)))) < size({fs}))"
        )
        bad = f"exists({fs}, f -> NOT ({fits_sql(target, 'f')}))"
        return (
            f"CASE WHEN {non_scalar} THEN 'non_scalar_field' "
            f"WHEN {unknown} THEN 'unknown_field' "
            f"WHEN {bad} THEN 'bad_value' END"
        )
    return let(fields, body)


def patch_sql(fields: str, target: str) -> str:
    """Map of table column name to value text for a checked message."""
    return (
        f"map_from_entries(transform({fields}, f -> named_struct('key', {column_name_sql(target, 'f.name')}, "
        f"'value', {value_text_sql('f')})))"
    )
