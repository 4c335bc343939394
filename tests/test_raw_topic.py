"""Raw-topic jobs against the plain-Python model, on the odd-rows tables (nulls, repeats,
broken JSON, text coordinates, NaN, milliseconds) and on sf0.01."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

import oracle as O
from helpers import assert_same_rows
from sessionflow.plans import processed_topic as pt
from sessionflow.plans import raw_topic as rt


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder absent")
    return path


@pytest.fixture(scope="module")
def tables(folder):
    return {
        "messages": pq.read_table(f"{folder}/session_messages.parquet").to_pylist(),
        "processed": pq.read_table(f"{folder}/enriched_messages.parquet").to_pylist(),
        "best": O.geo_index(pq.read_table(f"{folder}/geo_points.parquet").to_pylist()),
    }


def _valid(tables):
    for m in tables["messages"]:
        o = O.parse(m["value"])
        if O.reason(o) is None:
            yield m, o


def test_validate(spark, folder, tables):
    expected = [(m["msg_offset"], O.reason(O.parse(m["value"])) is None, O.reason(O.parse(m["value"])))
                for m in tables["messages"]]
    assert_same_rows(rt.validate_session_messages(spark, folder).collect(), expected)


def test_decode(spark, folder, tables):
    expected = []
    for m in tables["messages"]:
        o = O.parse(m["value"])
        if o is None:
            expected.append((m["msg_offset"], None, None, None, None, None, None, True))
        else:
            expected.append((m["msg_offset"], O.text(o.get("session_id")), O.text(o.get("user_id")),
                             O.text(o.get("device_type")), O.number(o.get("latitude")),
                             O.number(o.get("longitude")), O.number(o.get("timestamp")), False))
    assert_same_rows(rt.decode_session_messages(spark, folder).collect(), expected)


def test_quarantine_summary(spark, folder, tables):
    by = collections.defaultdict(list)
    for m in tables["messages"]:
        r = O.reason(O.parse(m["value"]))
        if r is not None:
            by[r].append(m["msg_offset"])
    expected = [(r, len(v), len(set(v)), min(v), max(v)) for r, v in by.items()]
    assert_same_rows(rt.quarantine_summary(spark, folder).collect(), expected)


def test_enrich_batch(spark, folder, tables):
    expected = [(m["msg_offset"], *O.enrich(o, tables["best"])) for m, o in _valid(tables)]
    assert_same_rows(rt.enrich_sessions_batch(spark, folder).collect(), expected)


def test_quantize(spark, folder, tables):
    expected = []
    for m in tables["messages"]:
        o = O.parse(m["value"])
        if o is not None and O.is_number(o.get("latitude")) and O.is_number(o.get("longitude")):
            la, lo = float(o["latitude"]), float(o["longitude"])
            expected.append((m["msg_offset"], la, lo, O.quantize(la), O.quantize(lo)))
    assert_same_rows(rt.quantize_coordinates(spark, folder).collect(), expected, digits=12)


def test_lookup(spark, folder, tables):
    expected = []
    for m, o in _valid(tables):
        g = O.lookup(tables["best"], o["latitude"], o["longitude"])
        expected.append((m["msg_offset"], float(o["latitude"]), float(o["longitude"]),
                         g["place_id"] if g else None, g["country"] if g else "Unknown",
                         g["country_code"] if g else "Unknown"))
    assert_same_rows(rt.lookup_country_job(spark, folder).collect(), expected)


def test_format_event_time(spark, folder, tables):
    expected = [(m["msg_offset"], float(o["timestamp"]), O.utc_text(o["timestamp"])) for m, o in _valid(tables)]
    assert_same_rows(rt.format_event_time(spark, folder).collect(), expected)


def test_extras(spark, folder, tables):
    from pyspark.sql import functions as F

    job = rt.preserve_extra_fields_job(spark, folder)
    keys = F.map_keys("extras")
    assert job.where(F.size(keys) != F.size(F.array_distinct(keys))).count() == 0
    got = [(r.msg_offset, tuple(sorted((k, json.dumps(json.loads(v), sort_keys=True)) for k, v in r.extras.items())))
           for r in rt.preserve_extra_fields_job(spark, folder).collect()]
    expected = [(m["msg_offset"], tuple(sorted((k, json.dumps(v, sort_keys=True))
                                               for k, v in o.items() if k not in O.OWNED)))
                for m, o in _valid(tables)]
    assert_same_rows(got, expected)


def test_encode_round_trip(spark, folder, tables):
    got = []
    for r in rt.encode_sessions_job(spark, folder).collect():
        o = json.loads(r.value)
        got.append((r.msg_offset, json.dumps(o, sort_keys=True)))
    expected = []
    for m, o in _valid(tables):
        enriched = dict(zip(O.OWNED, O.enrich(o, tables["best"])))
        extras = {k: v for k, v in o.items() if k not in O.OWNED}
        expected.append((m["msg_offset"], json.dumps({**enriched, **extras}, sort_keys=True)))
    assert_same_rows(got, expected)


def test_inventory(spark, folder, tables):
    def kind(v):
        if isinstance(v, dict):
            return "object"
        if isinstance(v, list):
            return "array"
        if isinstance(v, str):
            return "string"
        if isinstance(v, bool):
            return "boolean"
        return "null" if v is None else "number"

    inv = collections.defaultdict(lambda: [0, set()])
    for m in tables["messages"]:
        o = O.parse(m["value"])
        for k, v in (o or {}).items():
            if k not in O.CORE:
                inv[k][0] += 1
                inv[k][1].add(kind(v))
    expected = [(k, n, tuple(sorted(t))) for k, (n, t) in inv.items()]
    got = [(r.field, r.messages, tuple(r.types)) for r in rt.extra_field_inventory(spark, folder).collect()]
    assert_same_rows(got, expected)


def test_duplicates_and_top_users(spark, folder, tables):
    d = collections.defaultdict(list)
    users = collections.defaultdict(lambda: [0, set()])
    for m in tables["messages"]:
        o = O.parse(m["value"])
        if o is None:
            continue
        if isinstance(o.get("session_id"), str):
            d[o["session_id"]].append(m)
        uid = O.text(o.get("user_id"))
        if uid is not None:
            users[uid][0] += 1
            if O.text(o.get("session_id")) is not None:
                users[uid][1].add(O.text(o.get("session_id")))
    expected = [(k, len(v), len({x["msg_offset"] for x in v}), len({x["value"] for x in v}),
                 min(x["msg_offset"] for x in v), max(x["msg_offset"] for x in v)) for k, v in d.items() if len(v) > 1]
    assert_same_rows(rt.duplicate_session_report(spark, folder).collect(), expected)
    ranked = sorted(users.items(), key=lambda kv: (-kv[1][0], kv[0].encode()))[:10]
    assert_same_rows(rt.top_users(spark, folder).collect(),
                     [(i + 1, k, n, len(s)) for i, (k, (n, s)) in enumerate(ranked)])


def test_late_messages(spark, folder, tables):
    import datetime

    expected = []
    for m, o in _valid(tables):
        ev = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(
            microseconds=O.epoch_micros(o["timestamp"]))
        lag = (m["msg_time"] - ev).total_seconds()
        if lag > 3600:
            expected.append((m["msg_offset"], lag))
    got = [(r.msg_offset, r.lag_seconds) for r in rt.late_message_report(spark, folder).collect()]
    assert_same_rows(got, expected, digits=6)


def test_unmatched(spark, folder, tables):
    import math

    groups = collections.defaultdict(lambda: [0, set()])
    for m, o in _valid(tables):
        if O.lookup(tables["best"], o["latitude"], o["longitude"]) is None:
            a, b = O.quantize(float(o["latitude"])), O.quantize(float(o["longitude"]))
            k = tuple("NaN" if (x is not None and math.isnan(x)) else (None if x is None else x + 0.0) for x in (a, b))
            groups[k][0] += 1
            if O.text(o.get("session_id")) is not None:
                groups[k][1].add(O.text(o.get("session_id")))
    expected = [(a, b, n, len(s)) for (a, b), (n, s) in groups.items()]
    assert_same_rows(rt.unmatched_coordinates_report(spark, folder).collect(), expected)


def test_archive_rows_and_consistency(spark, folder, tables):
    rows, diffs = [], []
    for m in tables["processed"]:
        o = O.parse(m["value"])
        if o is None:
            continue
        rows.append(O.archive_row(m))
        if O.is_number(o.get("latitude")) and O.is_number(o.get("longitude")):
            g = O.lookup(tables["best"], o["latitude"], o["longitude"])
            ec, ecc = (g["country"], g["country_code"]) if g else ("Unknown", "Unknown")
            es = "accepted" if "Greece" in ec else "rejected"

            def stored(k):
                return o.get(k) if isinstance(o.get(k), str) else None

            if (stored("country"), stored("country_code"), stored("status")) != (ec, ecc, es):
                diffs.append((m["msg_offset"], O.text(o.get("session_id")), stored("country"), ec,
                              stored("country_code"), ecc, stored("status"), es))
    assert_same_rows(pt.archive_rows_from_messages(spark, folder).collect(), rows)
    assert_same_rows(pt.enriched_topic_consistency(spark, folder).collect(), diffs)


@pytest.mark.parametrize("job", [rt.validate_session_messages, rt.enrich_sessions_batch, rt.quantize_coordinates])
def test_same_rows_without_ansi_mode(spark, odd_dir, job):
    expected = job(spark, odd_dir).collect()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = job(spark, odd_dir).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(got, expected)


def test_quarantine_by_producer(spark, folder, tables):
    from sessionflow.plans import delivery as dl

    reports = pq.read_table(f"{folder}/delivery_reports.parquet").to_pylist()
    producer = {}
    for r in reports:
        if r["error"] is None and r["msg_offset"] is not None:
            o = r["msg_offset"]
            producer[o] = min(producer.get(o, r["producer_id"]), r["producer_id"])
    groups = collections.defaultdict(list)
    for m in tables["messages"]:
        reason = O.reason(O.parse(m["value"]))
        if reason is not None:
            groups[(producer.get(m["msg_offset"]), reason)].append(m["msg_offset"])
    expected = [(p, r, len(v), len(set(v))) for (p, r), v in groups.items()]
    assert_same_rows(dl.quarantine_by_producer(spark, folder).collect(), expected)
