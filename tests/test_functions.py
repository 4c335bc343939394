"""Column functions and the enrichment on hand-built rows: golden cases, invalid
messages, rounding at midpoints and time zones."""

import datetime
import math

import oracle
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sessionflow.functions.coordinates import quantize
from sessionflow.functions.json_fields import is_object, parse_object, parse_object_map
from sessionflow.functions.times import epoch_to_utc_text, utc_text_to_instant
from sessionflow.operators.enrich import enrich_sessions
from sessionflow.operators.messages import validate_sessions
from sessionflow.sources.geo import default_geo


def _one_col(spark, values, fn, dtype="double"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {dtype}")
    return [r.y for r in df.select("i", fn(F.col("x")).alias("y")).orderBy("i").collect()]


EDGE = [39.00005, 38.99995, 38.24665, 0.00005, -0.00005, 1.03125, -1.03125, 42.83333333, 12.83333333,
        22.99995, 45.16665, 1e-9, 123456.78905, -0.0, 0.0, 2.5e-5, 7.5e-5]


def test_quantize_matches_python_round_on_edges(spark):
    got = _one_col(spark, EDGE, quantize)
    assert got == [round(x, 4) for x in EDGE]
    assert math.copysign(1.0, got[EDGE.index(-0.0)]) == -1.0


def test_quantize_special_values(spark):
    got = _one_col(spark, [float("nan"), float("inf"), float("-inf"), None], quantize)
    assert math.isnan(got[0]) and got[1:] == [None, None, None]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(min_value=-1_800_000_000, max_value=1_800_000_000), min_size=1, max_size=50))
def test_quantize_matches_python_near_midpoints(spark, ints):
    # x = k/10^5 + tiny offsets: values at or next to a rounding midpoint
    xs = []
    for k in ints:
        base = k / 100000.0
        xs += [base, math.nextafter(base, math.inf), math.nextafter(base, -math.inf)]
    got = _one_col(spark, xs, quantize)
    assert got == [round(x, 4) for x in xs]


TIMES = [(0, "1970-01-01 00:00:00+0000"), (1720000000, "2024-07-03 09:46:40+0000"),
         (1720000000.9, "2024-07-03 09:46:40+0000"), (-0.5, "1969-12-31 23:59:59+0000"),
         (1711855800, "2024-03-31 03:30:00+0000"), (1774747800, "2026-03-29 01:30:00+0000"),
         (253402300799, "9999-12-31 23:59:59+0000"), (-62135596800, "0001-01-01 00:00:00+0000")]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Athens", "America/New_York", "Asia/Kolkata"])
def test_utc_text_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _one_col(spark, [float(t) for t, _ in TIMES], epoch_to_utc_text)
        seconds = _one_col(spark, [s for _, s in TIMES], lambda c: F.unix_seconds(utc_text_to_instant(c)), "string")
        other = _one_col(spark, ["2024-07-03 09:46:40+0200", "1720000000", "junk"], utc_text_to_instant, "string")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [s for _, s in TIMES]
    assert seconds == [math.floor(t) for t, _ in TIMES]
    assert other == [None, None, None]


def _messages(spark, values):
    return spark.createDataFrame(
        [(i, 0, datetime.datetime(2026, 3, 20), v) for i, v in enumerate(values)],
        "msg_offset bigint, msg_partition int, msg_time timestamp, value string",
    )


# Golden rows over the built-in lookup: (latitude, longitude, country, code, status).
GOLDEN = [
    ("39.0", "22.0", "Greece", "GR", "accepted"),
    ("39", "22", "Greece", "GR", "accepted"),
    ("39.00004", "21.99996", "Greece", "GR", "accepted"),
    ("39.0001", "22.0", "Unknown", "Unknown", "rejected"),
    ("39.00005", "22.0", "Unknown", "Unknown", "rejected"),
    ("38.99995", "22.0", "Unknown", "Unknown", "rejected"),
    ("39.0", "35.0", "Turkey", "TR", "rejected"),
    ("42.83333333", "12.83333333", "Italy", "IT", "rejected"),
    ("38.0", "-97.0", "United States", "US", "rejected"),
    ("22.0", "39.0", "Unknown", "Unknown", "rejected"),
    ("1234.5", "0.0", "Unknown", "Unknown", "rejected"),
    ("NaN", "22.0", "Unknown", "Unknown", "rejected"),
]


def test_golden_enrichment(spark):
    values = [f'{{"session_id": "s{i}", "latitude": {la}, "longitude": {lo}, "timestamp": 1720000000}}'
              for i, (la, lo, *_rest) in enumerate(GOLDEN)]
    v = validate_sessions(_messages(spark, values)).where("valid")
    out = enrich_sessions(v, default_geo(spark)).orderBy("msg_offset").collect()
    assert [(r.country, r.country_code, r.status) for r in out] == [g[2:] for g in GOLDEN]
    assert {r.timestamp for r in out} == {"2024-07-03 09:46:40+0000"}


# Messages the service cannot enrich, with the first reason (made up for the test).
INVALID = [
    ("{bad", "not_object"), (" ", "not_object"), ("", "not_object"), ("null", "not_object"),
    ('[{"latitude": 39.0, "longitude": 22.0, "timestamp": 0}]', "not_object"),
    ("{'latitude': 39.0, 'longitude': 22.0, 'timestamp': 0}", "not_object"), ('"text"', "not_object"),
    ('{"longitude": 22.0, "timestamp": 0}', "bad_latitude"),
    ('{"latitude": null, "longitude": 22.0, "timestamp": 0}', "bad_latitude"),
    ('{"latitude": "39.0", "longitude": 22.0, "timestamp": 0}', "bad_latitude"),
    ('{"latitude": "NaN", "longitude": 22.0, "timestamp": 0}', "bad_latitude"),
    ('{"latitude": true, "longitude": 22.0, "timestamp": 0}', "bad_latitude"),
    ('{"latitude": 39.0, "longitude": [22.0], "timestamp": 0}', "bad_longitude"),
    ('{"latitude": 39.0, "longitude": 22.0, "timestamp": "2024-07-03 09:46:40+0000"}', "bad_timestamp"),
    ('{"latitude": 39.0, "longitude": 22.0, "timestamp": 1720000000000}', "bad_timestamp"),
    ('{"latitude": 39.0, "longitude": 22.0, "timestamp": NaN}', "bad_timestamp"),
    ('{"latitude": 39.0, "longitude": 22.0}', "bad_timestamp"),
    ('{"latitude": "x", "latitude": 39.0, "longitude": 22.0, "timestamp": 0}', None),
    ('{"latitude": 39.0, "latitude": "x", "longitude": 22.0, "timestamp": 0}', "bad_latitude"),
    ('{"latitude": NaN, "longitude": -0.0, "timestamp": -0.5}', None),
    ("{}", "bad_latitude"),
]


def test_invalid_reasons(spark):
    out = validate_sessions(_messages(spark, [v for v, _ in INVALID])).orderBy("msg_offset").collect()
    assert [r.reason for r in out] == [r for _, r in INVALID]
    assert [r.valid for r in out] == [r is None for _, r in INVALID]


def test_open_record_keeps_extras_and_overwrites_owned(spark):
    from sessionflow.operators.messages import encode_sessions, extra_fields
    import json

    value = ('{"latitude": 39.0, "longitude": 22.0, "timestamp": 0, "app": {"tags": [1, 2]}, '
             '"status": "x", "country": "Nowhere"}')
    v = validate_sessions(extra_fields(_messages(spark, [value]))).where("valid")
    enc = encode_sessions(enrich_sessions(v, default_geo(spark))).collect()[0].value
    o = json.loads(enc)
    assert o["app"] == {"tags": [1, 2]} and o["status"] == "accepted" and o["country"] == "Greece"
    assert o["session_id"] is None and o["timestamp"] == "1970-01-01 00:00:00+0000"


def test_extras_keep_non_finite_numbers_and_odd_keys(spark):
    from sessionflow.operators.messages import encode_sessions, extra_fields, preserve_extra_fields
    import json

    # made-up message: a NaN extra, a key with a quote and a non-ASCII key
    value = ('{"latitude": 39.0, "longitude": 22.0, "timestamp": 0, "score": NaN, "hi": -Infinity, '
             '"say \\"x\\"": "\\u00e9t\\u00e9", "place_label": "Αθήνα", "n": 1.50}')
    v = validate_sessions(extra_fields(_messages(spark, [value]))).where("valid")
    row = preserve_extra_fields(v.drop("_extras")).collect()[0]
    extras = {k: json.loads(x) for k, x in row.extras.items()}
    assert math.isnan(extras["score"]) and extras["hi"] == float("-inf")
    assert extras['say "x"'] == "été" and extras["place_label"] == "Αθήνα"
    assert extras["n"] == 1.5
    o = json.loads(encode_sessions(enrich_sessions(v, default_geo(spark))).collect()[0].value)
    assert math.isnan(o["score"]) and o['say "x"'] == "été" and o["country"] == "Greece"


def test_split_valid_modes(spark):
    from sessionflow.operators.messages import split_valid

    values = [v for v, _ in INVALID[:9]] + ['{"latitude": 39.0, "longitude": 22.0, "timestamp": 0}']
    good, bad = split_valid(_messages(spark, values))
    assert good.count() == 1 and bad.count() == 9
    assert set(bad.columns) == {"msg_offset", "msg_partition", "msg_time", "value", "reason"}
    good, _ = split_valid(_messages(spark, values), on_error="fail")
    with pytest.raises(Exception, match="invalid session message at offset"):
        good.count()
    with pytest.raises(ValueError):
        split_valid(_messages(spark, values), on_error="ignore")


def test_repeated_keys_keep_last_value(spark):
    import json

    from sessionflow.operators.messages import encode_sessions, extra_fields, field_inventory, preserve_extra_fields

    # made-up message repeating a core key and an extra key
    value = ('{"latitude": 0.5, "app": 1, "longitude": 22.0, "timestamp": 0, "latitude": 39.0, '
             '"app": {"x": [1, 2]}}')
    msgs = _messages(spark, [value])
    v = validate_sessions(extra_fields(msgs)).where("valid").collect()
    assert len(v) == 1 and v[0].latitude == 39.0
    ex = preserve_extra_fields(validate_sessions(msgs).where("valid")).collect()[0].extras
    assert list(ex) == ["app"] and json.loads(ex["app"]) == {"x": [1, 2]}
    inv = field_inventory(msgs).collect()
    assert [(r.field, r.kind) for r in inv] == [("app", "object")]
    enriched = enrich_sessions(validate_sessions(extra_fields(msgs)).where("valid"), default_geo(spark))
    enc = json.loads(encode_sessions(enriched).collect()[0].value)
    assert enc["country"] == "Greece" and enc["app"] == {"x": [1, 2]}


def test_only_exactly_one_object_is_a_message(spark):
    # Made up for the test: one good object with everything that may stand around it.
    good = '{"latitude": 1.5, "a": {"b": [1, "}"]}}'
    texts = [good, f"  {good}\n", "{}", *(good + rest for rest in (
        " trailing", "}", '{"a":1}', ",", " // c", "]", "],[", ',{"a":1}', " null", "," + good)),
        good[:-1], good[:-3], "", " ", "null", "[]", f"[{good}]", "1", '"{}"', "{'a': 1}", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, value string").repartition(2)
    got = df.select("i", is_object(parse_object(F.col("value"))).alias("s"), parse_object_map(F.col("value")).isNotNull().alias("m"))
    found = {r.i: (r.s, r.m) for r in got.collect()}
    assert found == {i: (oracle.parse(text) is not None,) * 2 for i, text in enumerate(texts)}
