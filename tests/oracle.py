"""A plain-Python model of the session service, used as an oracle in tests.

It follows the service's own rules step by step with the standard library: ``json.loads``
(last duplicate key wins, NaN allowed), ``round(x, 4)`` on the exact binary value, and
``datetime`` arithmetic in UTC. It runs in the test process over small tables only.
"""

from __future__ import annotations

import datetime
import decimal
import json
import math

CORE = ("session_id", "user_id", "device_type", "latitude", "longitude", "timestamp")
OWNED = CORE + ("country", "country_code", "status")
MIN_TS, MAX_TS = -62135596800, 253402300799
EPOCH = datetime.datetime(1970, 1, 1)


def parse(value):
    try:
        o = json.loads(value)
    except Exception:
        return None
    return o if isinstance(o, dict) else None


def archive_row(message):
    """The message's offset and archive columns, or None if it is not one JSON object."""
    o = parse(message["value"])
    if o is None:
        return None
    columns = [number(o.get(c)) if c in ("latitude", "longitude") else text(o.get(c)) for c in OWNED]
    return (message["msg_offset"], *columns)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def text(v):
    if isinstance(v, str):
        return v
    if is_number(v):
        return str(v)
    return None


def number(v):
    return float(v) if is_number(v) else None


def reason(o):
    if o is None:
        return "not_object"
    if not is_number(o.get("latitude")):
        return "bad_latitude"
    if not is_number(o.get("longitude")):
        return "bad_longitude"
    t = o.get("timestamp")
    if not is_number(t) or not (MIN_TS <= t <= MAX_TS):
        return "bad_timestamp"
    return None


def quantize(x):
    if math.isnan(x):
        return float("nan")
    if math.isinf(x):
        return None
    return round(x, 4)


def geo_index(geo_rows):
    best = {}
    for g in sorted(geo_rows, key=lambda g: g["place_id"]):
        if g["lat"] is None or g["lon"] is None:
            continue
        best.setdefault((g["lat"] + 0.0, g["lon"] + 0.0), g)
    return best


def lookup(best, lat, lon):
    a, b = quantize(float(lat)), quantize(float(lon))
    if a is None or b is None or math.isnan(a) or math.isnan(b):
        return None
    return best.get((a + 0.0, b + 0.0))


def utc_text(seconds):
    return (EPOCH + datetime.timedelta(seconds=math.floor(seconds))).strftime("%Y-%m-%d %H:%M:%S") + "+0000"


def epoch_micros(seconds):
    return int(decimal.Decimal(repr(float(seconds))).scaleb(6).to_integral_value(rounding=decimal.ROUND_FLOOR))


def enrich(o, best, accept=("Greece",)):
    g = lookup(best, o["latitude"], o["longitude"])
    country = g["country"] if g else "Unknown"
    code = g["country_code"] if g else "Unknown"
    status = "accepted" if any(a in country for a in accept) else "rejected"
    return (text(o.get("session_id")), text(o.get("user_id")), text(o.get("device_type")),
            float(o["latitude"]), float(o["longitude"]), utc_text(o["timestamp"]), country, code, status)
