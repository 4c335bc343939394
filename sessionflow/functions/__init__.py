"""Column expressions shared by every operator. All are built-in Spark expressions."""

from sessionflow.functions.coordinates import quantize
from sessionflow.functions.json_fields import (
    CORE_FIELDS,
    is_json_number,
    json_double,
    json_text,
    json_type,
    parse_object,
)
from sessionflow.functions.times import (
    epoch_to_utc_text,
    utc_date,
    utc_hour_start,
    utc_minute_start,
    utc_text_to_instant,
    offset_text_to_instant,
)

__all__ = [
    "CORE_FIELDS",
    "epoch_to_utc_text",
    "is_json_number",
    "json_double",
    "json_text",
    "json_type",
    "offset_text_to_instant",
    "parse_object",
    "quantize",
    "utc_date",
    "utc_hour_start",
    "utc_minute_start",
    "utc_text_to_instant",
]
