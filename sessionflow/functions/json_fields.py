"""Typed access to fields of JSON session messages.

Messages are parsed with ``from_json`` into a struct whose fields are ``VARIANT``. A
variant keeps the JSON type of each value, so a coordinate sent as the text ``"39.0"``
is told apart from the number ``39.0``, and the bare token ``NaN`` from the text
``"NaN"``. The JSON parser skips fields that are not declared, so kilobyte-long extras
cost no more than a scan over their bytes. A repeated key keeps its last value.

A value is "one JSON object" when the parser returns a struct and reports no corrupt
record: blank text, broken or truncated text, ``null``, arrays, bare strings and
single-quoted keys all fail that test.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

# The six fields a session event is made of.
CORE_FIELDS = ("session_id", "user_id", "device_type", "latitude", "longitude", "timestamp")

# Name of the parser's corrupt-record field; chosen so it cannot clash with a real field.
END_MARK = "__end_of_message__"

# Strict JSON as Python's json module reads it: double quotes only, NaN and Infinity allowed.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "true",
}

# Variant type names (as schema_of_variant prints them) that stand for a JSON number.
_INTEGRAL_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DOUBLE", "FLOAT")


def _only_object(value: Column, kind: str) -> Column:
    """The text parsed as one JSON object of type ``kind``; null if it is anything else.

    The JSON reader ignores what follows an object. Read as the first element of an array
    whose second is an end mark, text with anything behind its object has another element,
    breaks the array or closes it before the mark.
    """
    parsed = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{END_MARK}":1}}]')), f"array<{kind}>", JSON_OPTIONS)
    return F.when((F.size(parsed) == 2) & F.get(parsed, F.lit(1))[END_MARK].isNotNull(), F.get(parsed, F.lit(0)))


def parse_object(value: Column, fields: Iterable[str] = CORE_FIELDS) -> Column:
    """Parse JSON text into a struct of VARIANT fields; null unless it is exactly one object."""
    columns = ", ".join(f"`{name}`: variant" for name in [*fields, END_MARK])
    return _only_object(value, f"struct<{columns}>")


def parse_object_map(value: Column) -> Column:
    """Parse JSON text into a MAP<STRING, VARIANT> of its top-level fields, a repeated
    key keeping only its last value; null when the text is not one JSON object.

    The JSON reader keeps every occurrence of a repeated key in a map, and a map lookup
    would find the first. Maps whose keys repeat (rare) have the entries followed by a
    later one with the same key dropped; the others pass through untouched, so the
    lambda-based clean-up costs nothing on ordinary messages.
    """
    m = _only_object(value, "map<string,variant>")
    keys = F.map_keys(m)
    kept = F.filter(
        F.map_entries(m),
        lambda e, i: ~F.exists(F.slice(keys, i + 2, F.size(keys)), lambda k: k == e["key"]),
    )
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), m).otherwise(F.map_from_entries(kept))


def is_object(parsed: Column) -> Column:
    """True when the parsed text was exactly one JSON object; never null."""
    return parsed.isNotNull()


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; null when the field is absent."""
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    """True when the variant holds a JSON number (NaN and Infinity included); never null."""
    t = json_type(v)
    return F.coalesce(t.isin(*_INTEGRAL_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_json_text(v: Column) -> Column:
    """True when the variant holds a JSON string; never null."""
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


# Codes of ``json_kind_code``.
ABSENT, TEXT, NUMBER, OTHER = 0, 1, 2, 3


def json_kind_code(v: Column) -> Column:
    """One small integer per value: ABSENT (missing or JSON null), TEXT, NUMBER or OTHER
    (object, array, boolean). Computing it once per field lets every later test reuse
    it instead of asking for the variant's type again."""
    t = json_type(v)
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(ABSENT))
        .when(t == "STRING", F.lit(TEXT))
        .when(t.isin(*_INTEGRAL_TYPES) | t.startswith("DECIMAL"), F.lit(NUMBER))
        .otherwise(F.lit(OTHER))
    )


def json_double(v: Column) -> Column:
    """The JSON number as a DOUBLE; null for every other type, absent or null."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def json_double_exact(v: Column, value: Column, name: str) -> Column:
    """``json_double`` that also keeps the sign of a negative zero.

    Variant parsing stores ``-0.0`` as the decimal 0 and loses its sign. Only for a value
    equal to zero is the field read again through a typed DOUBLE parse, which keeps it;
    every other row pays nothing extra.
    """
    d = json_double(v)
    typed = F.from_json(value, f"`{name}` DOUBLE", JSON_OPTIONS)[name]
    return F.when(d == 0, F.coalesce(typed, d)).otherwise(d)


def json_text(v: Column) -> Column:
    """Text as is and a number as its decimal text; null for any other type."""
    return F.when(is_json_text(v) | is_json_number(v), F.try_variant_get(v, "$", "string"))


def json_text_only(v: Column) -> Column:
    """The JSON string itself; null for numbers and every other type."""
    return F.when(is_json_text(v), F.try_variant_get(v, "$", "string"))


def json_typed(v: Column, wanted: DataType) -> Column:
    """A variant as text, whole number, list or object of such, as ``wanted`` says.

    A value of another JSON type is null, in its own place only.
    """
    kind = json_type(v)
    if isinstance(wanted, StringType):
        return json_text_only(v)
    if isinstance(wanted, LongType):
        return F.when(kind == "BIGINT", F.try_variant_get(v, "$", "bigint"))
    if isinstance(wanted, ArrayType):
        items = F.transform(F.try_variant_get(v, "$", "array<variant>"), lambda x: json_typed(x, wanted.elementType))
        return F.when(kind.startswith("ARRAY"), items)
    if isinstance(wanted, StructType):
        fields = [json_typed(F.try_variant_get(v, f"$['{f.name}']", "variant"), f.dataType).alias(f.name) for f in wanted]
        return F.when(kind.startswith("OBJECT"), F.struct(*fields))
    raise TypeError(f"JSON fields can't be read as {wanted.simpleString()}")


def json_kind(v: Column) -> Column:
    """JSON type name of a variant as JSON itself names it: object, array, string,
    number, boolean or null."""
    t = json_type(v)
    return (
        F.when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(is_json_number(v), "number")
    )
