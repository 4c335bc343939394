"""An archive compared with its topic, and users erased from it, against plain Python."""

import collections
import datetime
import json
import math
import re

import pytest

from helpers import assert_same_rows
from oracle import archive_row, number, parse, text
from sessionflow.plans.processed_topic import archive_topic_reconciliation
from sessionflow.plans.streams import archive_evolve_schema
from sessionflow.sources.tables import SchemaMismatch
from sessionflow.streaming import jobs as J

VALUES = ("user_id", "device_type", "latitude", "longitude", "timestamp", "country", "country_code", "status")
SESSION = {"user_id": "u", "device_type": None, "latitude": 1.0, "longitude": float("nan"), "timestamp": "t", "country": "c", "country_code": "cc", "status": "s"}


def _cell(x):
    return "NaN" if isinstance(x, float) and math.isnan(x) else x


def _differences(messages, archive):
    first, sent, kept = {}, collections.defaultdict(set), collections.defaultdict(set)
    for r in messages:
        o = parse(r.value) or {}
        if isinstance(o.get("session_id"), str):
            s = o["session_id"]
            first[s] = min(r.msg_offset, first.get(s, r.msg_offset))
            for c in VALUES:
                sent[s, c].add(_cell((number if c in ("latitude", "longitude") else text)(o.get(c))))
    for r in archive:
        for c in VALUES:
            kept[r.session_id, c].add(_cell(r[c]))
    for s, offset in first.items():
        differs = [c for c in VALUES if sent[s, c] != kept[s, c]] if (s, "status") in kept else []
        if differs or (s, "status") not in kept:
            yield s, "changed" if differs else "missing", differs, offset


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_sessions_that_differ_from_the_topic(spark, data_root, which):
    read = lambda name: spark.read.parquet(f"{data_root}/{which}/{name}.parquet").collect()
    assert_same_rows(archive_topic_reconciliation(spark, f"{data_root}/{which}").collect(), _differences(read("enriched_messages"), read("session_archive")))


def _seconds(time):
    if re.fullmatch(r"[0-9]+", time or "", re.A):
        return int(time) if int(time) <= 253402300799 else None
    try:
        return datetime.datetime.strptime(time, "%Y-%m-%d %H:%M:%S+0000").replace(tzinfo=datetime.timezone.utc).timestamp()
    except (TypeError, ValueError):
        return None


def _text(x):
    return x if isinstance(x, str) else None


def _whole(x):
    return x if isinstance(x, int) and not isinstance(x, bool) else None


def _new_fields(o):
    app, tags = o.get("app"), None
    if isinstance(app, dict):
        tags = app.get("tags")
        app = (_text(app.get("version")), _whole(app.get("build")), tuple(map(_whole, tags)) if isinstance(tags, list) else None)
    else:
        app = None
    return (*[_text(o.get(c)) for c in ("referrer", "user_agent", "place_label")], app)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_archive_takes_in_new_fields(spark, data_root, which):
    read = lambda name: spark.read.parquet(f"{data_root}/{which}/{name}.parquet").collect()
    sent = [(*archive_row(r)[1:], *_new_fields(parse(r.value))) for r in read("enriched_messages") if archive_row(r)]
    assert any(r[-1] for r in sent) or any(r[-4] for r in sent)
    assert_same_rows(archive_evolve_schema(spark, f"{data_root}/{which}").collect(), [*[(*r, *[None] * 4) for r in read("session_archive")], *sent])


def test_new_fields_of_other_types_are_null_in_their_place(spark, scratch):
    apps = [{"version": 1, "build": 2.0, "tags": [1, "2", None, 3]}, {}, [], "app", {"version": "é", "build": 7, "tags": []}]
    values = [(i, 0, datetime.datetime(2026, 3, 1), json.dumps({"app": app, "referrer": app})) for i, app in enumerate(apps)]
    spark.createDataFrame(values, "msg_offset long, msg_partition int, msg_time timestamp, value string").write.parquet(f"{scratch}/in")
    table = "sessionflow_test_ns.evolving"

    def run(added):
        J.await_stream(J.start_archive(spark, f"{scratch}/in", f"{scratch}/archive", f"{scratch}/bad", f"{scratch}/ck", table=table, added=added))

    for _ in range(2):
        run("referrer STRING, app STRUCT<version: STRING, build: BIGINT, tags: ARRAY<BIGINT>>")
        rows = spark.table(table).orderBy("msg_offset").collect()
        assert [r.app and tuple(r.app) for r in rows] == [(None, None, [1, None, None, 3]), (None, None, None), None, None, ("é", 7, [])]
        assert [r.referrer for r in rows] == [None, None, None, "app", None]
    with pytest.raises(SchemaMismatch):
        run("referrer BIGINT")
