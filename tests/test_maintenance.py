"""Stored tables that streams and maintenance share, and messages sent through again."""

import datetime
import json
import re

import pytest

from sessionflow.operators.messages import ANALYTICS_SCHEMA, ARCHIVE_COLUMNS
from sessionflow.plans import raw_topic as rt
from sessionflow.plans import streams as st
from sessionflow.plans.archive_reports import backfill_days, read_analytics
from sessionflow.sources.dated_table import DatedTable, has_unfinished_batch
from sessionflow.streaming import jobs as J

from helpers import assert_same_rows
from oracle import archive_row, parse, reason


def _day(timestamp):
    return timestamp[:10] if timestamp and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\+0000", timestamp) else None


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_maintained_table_holds_each_row_once(spark, data_root, which):
    folder, days = f"{data_root}/{which}", ("2026-03-14", "2026-03-16")
    got = [tuple(r)[:9] for r in st.maintain_analytics_table(spark, folder, days).collect()]
    topic = [archive_row(r) for r in spark.read.parquet(f"{folder}/enriched_messages.parquet").collect()]
    archive = spark.read.parquet(f"{folder}/session_archive.parquet").select(*ARCHIVE_COLUMNS).collect()
    rows = [r[1:] for r in topic if r and _day(r[6]) not in days] + [tuple(r) for r in archive if _day(r[5]) in days]
    assert_same_rows(got, {repr(r): r for r in rows}.values())


def test_repeated_maintenance_changes_nothing(spark, odd_dir, scratch):
    path, checkpoint, days = f"{scratch}/t", f"{scratch}/ck", ("2026-03-14", "2026-03-16")
    archive = spark.read.parquet(f"{odd_dir}/session_archive.parquet")

    def run():
        J.await_stream(J.start_ingest(spark, f"{odd_dir}/enriched_messages.parquet", path, checkpoint))
        backfill_days(spark, archive, path, days)
        DatedTable(spark, path, ANALYTICS_SCHEMA).compact([checkpoint])
        return read_analytics(spark, path).collect()

    first = run()
    files = lambda: set(spark.read.parquet(f"{path}/event_date=2026-03-15").inputFiles())
    before = files()
    assert_same_rows(run(), first)
    assert files() == before


def test_compaction_waits_for_an_unfinished_batch(spark, odd_dir, scratch):
    path, checkpoint = f"{scratch}/t", f"{scratch}/ck"
    assert not has_unfinished_batch(spark, checkpoint)
    J.await_stream(J.start_ingest(spark, f"{odd_dir}/enriched_messages.parquet", path, checkpoint))
    assert not has_unfinished_batch(spark, checkpoint)
    with open(f"{checkpoint}/offsets/0") as file, open(f"{checkpoint}/offsets/1", "w") as begun:
        begun.write(file.read())
    with pytest.raises(ValueError, match="unfinished batch"):
        DatedTable(spark, path, ANALYTICS_SCHEMA).compact([checkpoint])


def _latest(rows):
    found = {}
    for r in rows:
        o = parse(r["value"])
        if o and isinstance(o.get("user_id"), str) and isinstance(o.get("timestamp"), str) and _day(o["timestamp"]):
            time = datetime.datetime.strptime(o["timestamp"], "%Y-%m-%d %H:%M:%S+0000")
            text = [o.get(c) if isinstance(o.get(c), str) else None for c in ("session_id", "device_type", "country", "status")]
            found[o["user_id"]] = max(found.get(o["user_id"], ((time, -1), None)), ((time, r["msg_offset"]), text), key=lambda x: x[0])
    return [(user, *text, *order) for user, (order, text) in found.items()]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_latest_sessions(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = st.latest_user_session_stream(spark, folder).collect()
    assert_same_rows(got, _latest(spark.read.parquet(f"{folder}/enriched_messages.parquet").collect()))


def test_late_and_replayed_rows_never_replace_newer_ones(spark, scratch):
    """Newest first, then late rows, then all again by a stream with a new checkpoint at the old path."""
    schema = "msg_offset long, msg_partition int, msg_time timestamp, value string"
    row = lambda i, minute: (i, 0, None, json.dumps({"user_id": "u", "session_id": f"s{i}", "timestamp": f"2026-03-14 00:{minute:02d}:00+0000"}))
    landing, out = f"{scratch}/in", f"{scratch}/out"

    def run(rows, checkpoint):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        J.await_stream(J.start_aggregate(J.latest_sessions(J.read_topic(spark, landing, stream=True)), out, checkpoint))
        return J.greatest_per_key(spark.read.parquet(out), ["user_id"], ["event_time", "msg_offset"]).first().session_id

    assert run([row(5, 30)], f"{scratch}/a") == "s5"
    assert run([row(9, 10), row(4, 30)], f"{scratch}/a") == "s5"
    assert run([row(1, 1)], f"{scratch}/b") == "s5"


def test_counts_of_a_new_checkpoint_stand(spark, scratch):
    """A stream that counted in three batches, then one that counts all at once under its first batch id."""
    rows = lambda n: spark.range(n).selectExpr("id msg_offset", "0 msg_partition", "timestamp'2026-01-01' msg_time", "'{\"timestamp\":\"2026-03-14 00:00:00+0000\",\"status\":\"x\"}' value")
    landing, out = f"{scratch}/in", f"{scratch}/out"

    def run(checkpoint):
        J.await_stream(J.start_aggregate(J.minute_status_counts(J.read_topic(spark, landing, stream=True)), out, checkpoint))
        return J.latest_per_key(spark.read.parquet(out), ["minute_start", "status"]).first().sessions

    for n in (1, 2, 3):
        rows(1).write.mode("append").parquet(landing)
        assert run(f"{scratch}/a") == n
    rows(4).write.mode("append").parquet(landing)
    assert run(f"{scratch}/b") == 7


def _repaired(value):
    """The repaired fields, their names and the whole object, or None if it can't or needn't be repaired."""
    o = parse(value)
    if o is None or reason(o) is None:
        return None
    new, names = dict(o), []
    for name in ("latitude", "longitude", "timestamp"):
        v = o.get(name)
        if isinstance(v, str) and re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", v):
            v = float(v)
        elif name == "timestamp" and isinstance(v, str) and _day(v):
            v = datetime.datetime.strptime(v, "%Y-%m-%d %H:%M:%S%z").timestamp()
        if name == "timestamp" and isinstance(v, (int, float)) and not isinstance(v, bool) and v > 253402300799:
            v = v / 1000
        if v is not o.get(name):
            new[name] = v
            names.append(name)
    return None if reason(new) else (new, names)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_repaired_messages(spark, data_root, which, scratch):
    folder = f"{data_root}/{which}"
    raw = spark.read.parquet(f"{folder}/session_messages.parquet").collect()
    want = {id(r): _repaired(r["value"]) for r in raw}
    got = rt.repair_quarantined_messages(spark, folder, scratch).collect()
    assert_same_rows(got, [
        (r["msg_offset"], new["session_id"] if isinstance(new.get("session_id"), str) else None,
         *[float(new[c]) for c in ("latitude", "longitude", "timestamp")], names)
        for r in raw if want[id(r)] for new, names in [want[id(r)]]])
    published = {r.msg_offset: parse(r.value) for r in spark.read.parquet(f"{scratch}/repaired").collect()}
    assert published and published == {r["msg_offset"]: want[id(r)][0] for r in raw if want[id(r)]}
    rt.repair_quarantined_messages(spark, folder, scratch)
    assert spark.read.parquet(f"{scratch}/repaired").count() == len(published)
    left = spark.read.parquet(f"{scratch}/quarantine-*")
    assert left.select("msg_offset").distinct().count() == len({r["msg_offset"] for r in raw if reason(parse(r["value"])) and not want[id(r)]})
