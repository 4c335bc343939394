"""Turning topic messages into typed session rows and back.

A topic row has ``msg_offset``, ``msg_partition``, ``msg_time`` and ``value`` (UTF-8 JSON
text). Every operator here is narrow: one row in, at most one row out, no shuffle, so the
same code runs on a batch table and inside a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.functions.json_fields import (
    CORE_FIELDS,
    JSON_OPTIONS,
    is_json_number,
    is_object,
    json_double_exact,
    json_kind,
    json_kind_code,
    json_text,
    json_text_only,
    json_typed,
    parse_object,
    parse_object_map,
    NUMBER,
    TEXT,
)
from sessionflow.functions.times import epoch_in_range, offset_text_to_instant, utc_date

# Fields the enrichment owns: an incoming value of them is replaced, not carried.
ENRICHED_FIELDS = ("country", "country_code", "status")

# Fields of an enriched session, in the order they are written.
SESSION_COLUMNS = CORE_FIELDS + ENRICHED_FIELDS

# Rejection reasons, in the order they are checked.
REASONS = ("not_object", "bad_latitude", "bad_longitude", "bad_timestamp")

_PARSED = "_parsed"
_MAP = "_map"


def parse_messages(messages: DataFrame, fields=CORE_FIELDS) -> DataFrame:
    """Add ``_parsed``: the value parsed into a struct of VARIANT fields.

    The parse sits under a one-row generator (``inline`` of a one-element array). A
    filter on parsed fields cannot be pushed below a generator, so the optimizer cannot
    copy the parse into the filter and run it twice per message; each value is parsed
    once. Messages that already carry their whole object as a map (``extra_fields``)
    are not parsed again: the struct is taken from the map.
    """
    if _MAP in messages.columns:
        m = F.col(_MAP)
        parsed = F.when(m.isNotNull(), F.struct(*[m[f].alias(f) for f in fields]))
        return messages.withColumn(_PARSED, parsed)
    return _fenced(messages, [*[F.col(c) for c in messages.columns],
                              parse_object(F.col("value"), fields).alias(_PARSED)])


def _fenced(df: DataFrame, cols: list[Column]) -> DataFrame:
    """``df.select(*cols)`` under a one-row generator, which filters above cannot be
    pushed through: expensive columns are computed once, then filtered.

    The columns are computed below the generator, as Spark shares repeated parts of
    expressions (such as the parse of a message) in a projection, but not in a generator."""
    computed = df.select(*cols)
    return computed.select(F.inline(F.array(F.struct(*computed.columns))))


def _field(name: str) -> Column:
    return F.col(_PARSED)[name]


def typed_messages(messages: DataFrame) -> DataFrame:
    """Messages with their parse (``_parsed``), ``_ok`` (one JSON object), each core
    field's JSON type code (``_k_<field>``) and the timestamp as a number (``_ts``).

    These are fenced under a generator: filters on validity stop above it and read the
    small type columns, while the decoded values are computed above the fence only for
    the rows and columns a job keeps.
    """
    parsed = parse_messages(messages)
    ok = is_object(F.col(_PARSED))
    ts = F.when(ok & (json_kind_code(_field("timestamp")) == NUMBER),
                F.try_variant_get(_field("timestamp"), "$", "double"))
    return _fenced(parsed, [
        *[F.col(c) for c in parsed.columns],
        ok.alias("_ok"),
        *[json_kind_code(_field(c)).alias(f"_k_{c}") for c in CORE_FIELDS],
        ts.alias("_ts"),
    ])


def decode_sessions(messages: DataFrame) -> DataFrame:
    """Typed columns of raw session messages (one row per message, repeats kept).

    ``corrupt`` is true when ``value`` is not exactly one JSON object; then every parsed
    column is null. Otherwise ids and device are the JSON text (a number as its decimal
    text), coordinates and timestamp the JSON number as a DOUBLE (NaN kept); any other
    JSON type gives null. The topic columns are kept.
    """
    typed = typed_messages(messages)
    ok = F.col("_ok")

    def kind(c):
        return F.col(f"_k_{c}")

    def text(c):
        return F.when(ok & kind(c).isin(TEXT, NUMBER), F.try_variant_get(_field(c), "$", "string"))

    def number(c):
        d = F.when(ok & (kind(c) == NUMBER), F.try_variant_get(_field(c), "$", "double"))
        typed_double = F.from_json(F.col("value"), f"`{c}` DOUBLE", JSON_OPTIONS)[c]
        return F.when(d == 0, F.coalesce(typed_double, d)).otherwise(d)

    return typed.select(
        *[c for c in messages.columns if c != _MAP],
        *[text(c).alias(c) for c in ("session_id", "user_id", "device_type")],
        *[number(c).alias(c) for c in ("latitude", "longitude", "timestamp")],
        (~ok).alias("corrupt"),
        (ok & (kind("latitude") == NUMBER)).alias("_lat_ok"),
        (ok & (kind("longitude") == NUMBER)).alias("_lon_ok"),
        (ok & (kind("timestamp") == NUMBER) & epoch_in_range(F.col("_ts"))).alias("_ts_ok"),
    )


def _number(name: str) -> Column:
    return json_double_exact(_field(name), F.col("value"), name)


def rejection_reason(decoded: DataFrame) -> Column:
    """The first reason a decoded message cannot be enriched, or null when it can."""
    return (
        F.when(F.col("corrupt"), F.lit("not_object"))
        .when(~F.col("_lat_ok"), F.lit("bad_latitude"))
        .when(~F.col("_lon_ok"), F.lit("bad_longitude"))
        .when(~F.col("_ts_ok"), F.lit("bad_timestamp"))
    )


def validate_sessions(messages: DataFrame) -> DataFrame:
    """Decode and add ``reason`` (first failing check) and ``valid`` (reason is null).

    A message is valid when it is one JSON object whose ``latitude`` and ``longitude``
    are JSON numbers (NaN counts) and whose ``timestamp`` is a JSON number of epoch
    seconds between year 1 and year 9999.
    """
    decoded = decode_sessions(messages)
    return (
        decoded.withColumn("reason", rejection_reason(decoded))
        .withColumn("valid", F.col("reason").isNull())
        .drop("_lat_ok", "_lon_ok", "_ts_ok")
    )


def message_verdicts(messages: DataFrame) -> DataFrame:
    """The messages with the ``reason`` and ``valid`` of ``validate_sessions``, reading only
    the three fields that decide them."""
    parsed = parse_messages(messages, ("latitude", "longitude", "timestamp"))

    def is_number(name):
        return json_kind_code(_field(name)) == NUMBER

    seconds = F.try_variant_get(_field("timestamp"), "$", "double")
    reason = (
        F.when(~is_object(F.col(_PARSED)), F.lit("not_object"))
        .when(~is_number("latitude"), F.lit("bad_latitude"))
        .when(~is_number("longitude"), F.lit("bad_longitude"))
        .when(~(is_number("timestamp") & epoch_in_range(seconds)), F.lit("bad_timestamp"))
    )
    return parsed.select(*messages.columns, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


def valid_sessions(messages: DataFrame) -> DataFrame:
    """Only the valid messages, decoded (``reason`` and ``valid`` dropped)."""
    return validate_sessions(messages).where(F.col("valid")).drop("reason", "valid", "corrupt")


def split_valid(messages: DataFrame, on_error: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """Decoded valid rows and the invalid rows (topic columns plus ``reason``).

    ``on_error="fail"`` makes the valid side raise at the first invalid message instead,
    as a job that must not skip input would.
    """
    checked = validate_sessions(messages)
    if on_error == "fail":
        checked = checked.withColumn(
            "valid",
            F.when(
                F.col("valid"),
                F.lit(True),
            ).otherwise(
                F.raise_error(F.concat(F.lit("invalid session message at offset "),
                                       F.col("msg_offset").cast("string"), F.lit(": "), F.col("reason")))
            ),
        )
    elif on_error != "quarantine":
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    good = checked.where(F.col("valid")).drop("reason", "valid", "corrupt")
    bad = checked.where(~F.col("valid")).select(*messages.columns, "reason")
    return good, bad


# ---------------------------------------------------------------- extra fields



def extra_fields(messages: DataFrame, keep_enriched: bool = False) -> DataFrame:
    """Add ``_extras``: top-level fields other than the session's own, as a
    MAP<STRING, VARIANT> (last duplicate wins). Fields the enrichment owns are dropped
    unless ``keep_enriched``. Null when the value is not a JSON object.

    The whole object is parsed once into ``_map``; decoding and validation later read
    the session fields from it instead of parsing the text again.
    """
    owned = CORE_FIELDS if keep_enriched else SESSION_COLUMNS
    owned_list = F.array(*[F.lit(c) for c in owned])
    m = parse_object_map(F.col("value"))
    with_map = _fenced(messages, [*[F.col(c) for c in messages.columns], m.alias(_MAP)])
    return with_map.withColumn("_extras", F.map_filter(F.col(_MAP), lambda k, v: ~F.array_contains(owned_list, k)))


def _value_json(v: Column) -> Column:
    """JSON text of a variant; a NaN or infinite number is written as a bare token (as
    Python's json module writes it), not as the quoted string ``to_json`` gives."""
    is_double = F.coalesce(F.schema_of_variant(v) == "DOUBLE", F.lit(False))
    d = F.try_variant_get(v, "$", "double")
    return (
        F.when(is_double & F.isnan(d), F.lit("NaN"))
        .when(is_double & (d == F.lit(float("inf"))), F.lit("Infinity"))
        .when(is_double & (d == F.lit(float("-inf"))), F.lit("-Infinity"))
        .otherwise(F.to_json(v))
    )


def extras_as_json(extras: Column) -> Column:
    """MAP<STRING, VARIANT> to MAP<STRING, STRING> of JSON texts."""
    return F.transform_values(extras, lambda k, v: _value_json(v))


def extras_members(extras: Column) -> Column:
    """The members of a MAP<STRING, VARIANT> as JSON object text without braces,
    ``"key":value,...``; keys are escaped by the JSON writer.

    The map is written by one ``to_json``. Only when that text holds a quoted ``"NaN"``
    or ``"Infinity"`` (a non-finite number, or a string that reads so) is it written
    member by member, so that non-finite numbers come out as bare tokens.
    """
    def member(e):
        quoted = F.to_json(F.array(e["key"]))
        key = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
        return F.concat(key, F.lit(":"), _value_json(e["value"]))

    whole = F.to_json(extras)
    suspicious = whole.contains('"NaN"') | whole.contains('"Infinity"') | whole.contains('"-Infinity"')
    slow = F.array_join(F.transform(F.map_entries(extras), member), ",")
    return F.when(suspicious, slow).otherwise(F.substring(whole, F.lit(2), F.length(whole) - 2))


def preserve_extra_fields(valid: DataFrame) -> DataFrame:
    """Valid messages with ``extras``: every undeclared top-level field as JSON text.

    Incoming ``country``, ``country_code`` and ``status`` are left out: enrichment owns
    them. A message without extras gets an empty map.
    """
    with_extras = valid if "_extras" in valid.columns else extra_fields(valid)
    return with_extras.withColumn("extras", extras_as_json(F.col("_extras"))).drop("_extras", _MAP)


def field_inventory(messages: DataFrame) -> DataFrame:
    """One row per (message, undeclared top-level field) with the JSON kind of its value.

    Only JSON objects count; the six session fields are left out; a name repeated in one
    object appears once, with its last value.
    """
    m = parse_object_map(F.col("value"))
    core = F.array(*[F.lit(c) for c in CORE_FIELDS])
    return (
        messages.select(F.map_filter(m, lambda k, v: ~F.array_contains(core, k)).alias("_m"))
        .select(F.explode("_m").alias("field", "_v"))
        .select("field", json_kind(F.col("_v")).alias("kind"))
    )


# ---------------------------------------------------------------- encoding

def encode_sessions(enriched: DataFrame, extras: str | None = "_extras") -> DataFrame:
    """Add ``value``: one JSON object per enriched row, its nine fields in order (nulls
    written as JSON null), followed by the extra fields in ``extras`` when given.

    Decoding the text again gives the same values. Extras are spliced in as JSON text,
    so nested values pass through without a schema.
    """
    core = _bare_non_finite(F.to_json(F.struct(*[F.col(c) for c in SESSION_COLUMNS]), {"ignoreNullFields": "false"}))
    if extras is None or extras not in enriched.columns:
        return enriched.withColumn("value", core)
    members = extras_members(F.col(extras))
    has_extras = F.coalesce(F.size(F.col(extras)) > 0, F.lit(False))
    spliced = F.concat(F.expr("substring(_core, 1, length(_core) - 1)"), F.lit(","), F.col("_members"), F.lit("}"))
    return (
        enriched.withColumn("_core", core)
        .withColumn("_members", members)
        .withColumn("value", F.when(has_extras, spliced).otherwise(F.col("_core")))
        .drop("_core", "_members")
    )


def _bare_non_finite(core: Column) -> Column:
    """``to_json`` quotes NaN and infinite coordinates ("NaN"); write them as bare
    tokens, as JSON writers that allow them do, so that they decode as numbers again.
    Only rows with such a coordinate pay for the rewrite."""
    odd = F.lit(False)
    for c in ("latitude", "longitude"):
        x = F.col(c)
        odd = odd | F.coalesce(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(False))
    fixed = F.regexp_replace(core, r'"(latitude|longitude)":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    return F.when(odd, fixed).otherwise(core)


# ---------------------------------------------------------------- archive rows

# Archive table columns and types.
ARCHIVE_SCHEMA = (
    "session_id STRING, user_id STRING, device_type STRING, latitude DOUBLE, longitude DOUBLE, "
    "timestamp STRING, country STRING, country_code STRING, status STRING"
)
ARCHIVE_COLUMNS = SESSION_COLUMNS


def archive_rows(messages: DataFrame, added: StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Processed-topic messages to archive rows, and the unparseable messages.

    Rows: every message that is one JSON object; text fields as text (a number as its
    decimal text), coordinates as DOUBLE (else null), ``timestamp`` forced to text.
    Extra fields are dropped, except for those of ``added``, read by ``json_typed``.
    Quarantine: topic columns plus ``reason``.
    """
    added = added or StructType()
    parsed = parse_messages(messages, [*SESSION_COLUMNS, *added.names])
    ok = is_object(F.col(_PARSED))
    rows = parsed.where(ok).select(
        *[c for c in messages.columns if c != "value"],
        *[json_text(_field(c)).alias(c) for c in ("session_id", "user_id", "device_type")],
        *[_number(c).alias(c) for c in ("latitude", "longitude")],
        json_text(_field("timestamp")).alias("timestamp"),
        *[json_text(_field(c)).alias(c) for c in ENRICHED_FIELDS],
        *[json_typed(_field(f.name), f.dataType).alias(f.name) for f in added],
    )
    bad = parsed.where(~ok).select(*messages.columns, F.lit("not_object").alias("reason"))
    return rows, bad


# Analytics table: archive rows with their event time, partitioned by its UTC date.
ANALYTICS_SCHEMA = f"msg_offset BIGINT, {ARCHIVE_SCHEMA}, event_time TIMESTAMP, event_date DATE"


def analytics_rows(rows: DataFrame) -> DataFrame:
    """Archive rows with ``event_time`` (the timestamp text with any zone offset, as an
    instant) and ``event_date`` (its UTC date)."""
    timed = rows.withColumn("event_time", offset_text_to_instant(F.col("timestamp")))
    return timed.withColumn("event_date", utc_date(F.col("event_time")))


def enriched_fields(messages: DataFrame) -> DataFrame:
    """Processed-topic messages with the stored enrichment as text (null if absent or
    not text) and the coordinates as numbers; ``_object`` and ``_coords_ok`` flag rows
    that are JSON objects with numeric coordinates."""
    parsed = parse_messages(messages, SESSION_COLUMNS)
    ok = is_object(F.col(_PARSED))
    return parsed.select(
        *messages.columns,
        ok.alias("_object"),
        (ok & is_json_number(_field("latitude")) & is_json_number(_field("longitude"))).alias("_coords_ok"),
        json_text(_field("session_id")).alias("session_id"),
        _number("latitude").alias("latitude"),
        _number("longitude").alias("longitude"),
        *[json_text_only(_field(c)).alias("stored_" + c) for c in ENRICHED_FIELDS],
    )
