"""Streaming jobs: equal to the batch result, restart-safe, replay-safe, schema-checked."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from oracle import archive_row
from sessionflow.operators.enrich import prepare_geo
from sessionflow.operators.messages import SESSION_COLUMNS
from sessionflow.plans import archive_reports as ar
from sessionflow.plans import raw_topic as rt
from sessionflow.plans import streams as st
from sessionflow.sources.geo import default_geo, read_geo
from sessionflow.sources.tables import ReplaySafeAppend, SchemaMismatch, read_appended
from sessionflow.sources.topics import read_topic
from sessionflow.streaming import jobs as J

TOPIC = "msg_offset bigint, msg_partition int, msg_time timestamp, value string"


def _session(i, lat=39.0, lon=22.0, ts=1720000000, **extra):
    # made-up session events for the test
    o = {"session_id": f"s-{i}", "user_id": f"u-{i % 7}", "device_type": "iOS", "latitude": lat, "longitude": lon,
         "timestamp": ts, **extra}
    return json.dumps(o)


def _write_messages(spark, path, start, n, bad_every=0):
    rows = []
    for i in range(start, start + n):
        value = "{broken" if bad_every and i % bad_every == 0 else _session(i, lat=39.0 if i % 2 else 43.0,
                                                                               lon=22.0 if i % 2 else 25.0)
        rows.append((i, 0, datetime.datetime(2026, 3, 20, 12, 0, 0), value))
    spark.createDataFrame(rows, TOPIC).coalesce(1).write.parquet(path)


def test_enrich_stream_equals_batch(spark, odd_dir):
    streamed = st.enrich_session_stream(spark, odd_dir).collect()
    batch = rt.enrich_sessions_batch(spark, odd_dir).collect()
    assert_same_rows(streamed, batch)


def test_restart_adds_nothing_and_new_input_lands_once(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    geo = prepare_geo(default_geo(spark))
    _write_messages(spark, f"{landing}/a", 0, 100, bad_every=10)
    J.await_stream(J.start_enrich(spark, landing, geo, out, ck))
    assert read_topic(spark, f"{out}/topic").count() == 90
    J.await_stream(J.start_enrich(spark, landing, geo, out, ck))
    assert read_topic(spark, f"{out}/topic").count() == 90
    _write_messages(spark, f"{landing}/b", 100, 50)
    J.await_stream(J.start_enrich(spark, landing, geo, out, ck))
    topic = J.decode_enriched(read_topic(spark, f"{out}/topic"))
    assert topic.count() == 140
    assert topic.select("msg_offset").distinct().count() == 140
    q = read_appended(spark, f"{out}/quarantine")
    assert sorted(r.msg_offset for r in q.collect()) == list(range(0, 100, 10))
    assert {r.reason for r in q.collect()} == {"not_object"}
    accepted = topic.where("status = 'accepted'").count()
    assert accepted == 75 and topic.where("country = 'Bulgaria'").count() == 65


def test_replayed_batch_replaces_its_rows(spark, scratch):
    schema = "msg_offset BIGINT, session_id STRING"
    sink = ReplaySafeAppend(f"{scratch}/t", "w1", schema)
    b0 = spark.createDataFrame([(1, "a"), (2, "b")], schema)
    b1 = spark.createDataFrame([(3, "c")], schema)
    sink(b0, 0)
    sink(b1, 1)
    sink(b0, 0)
    sink(b1, 1)
    assert sorted(r.msg_offset for r in read_appended(spark, f"{scratch}/t").collect()) == [1, 2, 3]
    with pytest.raises(SchemaMismatch):
        sink(b0.withColumn("extra", F.lit(1)), 2)
    with pytest.raises(SchemaMismatch):
        sink(b0.withColumn("msg_offset", F.col("msg_offset").cast("string")), 2)


def test_other_writer_does_not_overwrite(spark, scratch):
    schema = "msg_offset BIGINT"
    ReplaySafeAppend(f"{scratch}/t", "w1", schema)(spark.createDataFrame([(1,)], schema), 0)
    ReplaySafeAppend(f"{scratch}/t", "w2", schema)(spark.createDataFrame([(2,)], schema), 0)
    assert sorted(r.msg_offset for r in read_appended(spark, f"{scratch}/t").collect()) == [1, 2]


def test_audit_laws(spark, odd_dir):
    audit = st.stream_batch_audit(spark, odd_dir).collect()
    assert [r.batch_id for r in audit] == list(range(len(audit)))
    assert all(r.rows_in == r.rows_out + r.rows_bad for r in audit)
    total = spark.read.parquet(f"{odd_dir}/session_messages.parquet").count()
    bad = rt.validate_session_messages(spark, odd_dir).where("NOT valid").count()
    assert sum(r.rows_in for r in audit) == total and sum(r.rows_bad for r in audit) == bad


def test_fail_mode_raises(spark, scratch):
    landing = f"{scratch}/landing"
    _write_messages(spark, landing, 0, 20, bad_every=7)
    q = J.start_enrich(spark, landing, prepare_geo(default_geo(spark)), f"{scratch}/out", f"{scratch}/ck",
                       on_error="fail")
    with pytest.raises(Exception, match="invalid session message at offset 0"):
        J.await_stream(q)


def test_archive_stream_creates_and_reuses_table(spark, odd_dir, scratch):
    src = f"{odd_dir}/enriched_messages.parquet"
    table = "sessionflow_test_ns.sessions_archive"
    path = f"{scratch}/archive"
    J.await_stream(J.start_archive(spark, src, path, f"{scratch}/q", f"{scratch}/ck", table=table))
    assert spark.catalog.databaseExists("sessionflow_test_ns")
    J.await_stream(J.start_archive(spark, src, path, f"{scratch}/q", f"{scratch}/ck", table=table))
    got = read_appended(spark, path, ["msg_offset", *SESSION_COLUMNS]).collect()
    from sessionflow.plans import processed_topic as pt

    expected = pt.archive_rows_from_messages(spark, odd_dir).collect()
    assert_same_rows(got, expected)
    assert_same_rows(spark.table(table).select("msg_offset", *SESSION_COLUMNS).collect(), expected)
    from sessionflow.sources.tables import ensure_table

    with pytest.raises(SchemaMismatch):
        ensure_table(spark, table, "msg_offset STRING", path)


def test_ingest_partitions_by_date_with_null_partition(spark, odd_dir):
    rows = st.ingest_analytics_stream(spark, odd_dir)
    got = rows.collect()
    from sessionflow.plans import processed_topic as pt

    assert len(got) == pt.archive_rows_from_messages(spark, odd_dir).count()
    assert any(r.event_date is None for r in got)
    assert all((r.event_date is None) == (r.event_time is None) for r in got)
    files = rows.inputFiles()
    assert any("event_date=__HIVE_DEFAULT_PARTITION__" in f for f in files)
    assert any("event_date=2026-03-14" in f for f in files)


def test_live_breakdown_matches_batch_and_survives_restart(spark, scratch):
    landing, ck, out = f"{scratch}/landing", f"{scratch}/ck", f"{scratch}/counts"
    geo = prepare_geo(default_geo(spark))
    _write_messages(spark, f"{landing}/a", 0, 30, bad_every=5)

    def run():
        agg = J.country_status_counts(read_topic(spark, landing, stream=True), geo)
        J.await_stream(J.start_aggregate(agg, out, ck))
        return {(r.country, r.status): r.sessions
                for r in J.latest_per_key(spark.read.parquet(out), ["country", "status"]).collect()}

    assert run() == {("Greece", "accepted"): 12, ("Bulgaria", "rejected"): 12}
    assert run() == {("Greece", "accepted"): 12, ("Bulgaria", "rejected"): 12}
    _write_messages(spark, f"{landing}/b", 30, 10)
    assert run() == {("Greece", "accepted"): 17, ("Bulgaria", "rejected"): 17}


def test_live_minutes_equal_batch_counts(spark, odd_dir):
    live = st.live_timeseries_stream(spark, odd_dir).collect()
    from sessionflow.functions.json_fields import is_object, json_text_only
    from sessionflow.functions.times import utc_minute_start, utc_text_to_instant
    from sessionflow.operators.messages import parse_messages

    p = parse_messages(spark.read.parquet(f"{odd_dir}/enriched_messages.parquet"), ("timestamp", "status"))
    rows = p.where(is_object(F.col("_parsed"))).select(
        utc_text_to_instant(json_text_only(F.col("_parsed")["timestamp"])).alias("t"),
        json_text_only(F.col("_parsed")["status"]).alias("status"),
    ).where("t IS NOT NULL")
    batch = rows.groupBy(utc_minute_start(F.col("t")).alias("m"), "status").count().collect()
    assert_same_rows(live, batch)


def test_dedupe_stream_keeps_first_offset(spark, odd_dir):
    got = st.dedupe_session_stream(spark, odd_dir).collect()
    enriched = rt.enrich_sessions_batch(spark, odd_dir).collect()
    first = {}
    no_id = []
    for r in sorted(enriched, key=lambda r: r.msg_offset):
        if r.session_id is None:
            no_id.append(r)
        else:
            first.setdefault(r.session_id, r)
    assert_same_rows(got, list(first.values()) + no_id)


def test_stages_chain_through_topic(spark, odd_dir):
    both = st.run_session_stages(spark, odd_dir).collect()
    batch = rt.enrich_sessions_batch(spark, odd_dir).select(*SESSION_COLUMNS).collect()
    assert_same_rows(both, batch)
    only_enrich = st.run_session_stages(spark, odd_dir, ["enrich"]).collect()
    assert_same_rows(only_enrich, batch)
    with pytest.raises(ValueError):
        st.run_session_stages(spark, odd_dir, ["nope"])


def _files_by_day(path):
    found = {}
    for folder, _, names in os.walk(path):
        day = os.path.relpath(folder, path).split(os.sep)[0]
        found.setdefault(day, set()).update(f"{folder}/{n}" for n in names if n.endswith(".parquet"))
    return found


def test_one_analytics_table_is_ingested_and_backfilled(spark, small_dir, scratch):
    """Ingest, backfill two days (the archive holds no row of the second), ingest more."""
    path, landing, backfilled = f"{scratch}/analytics", f"{scratch}/landing", ("2026-03-14", "2026-03-16")
    topic = spark.read.parquet(f"{small_dir}/enriched_messages.parquet")
    archive = spark.read.parquet(f"{small_dir}/session_archive.parquet")

    def ingest(messages):
        messages.write.mode("append").parquet(landing)
        J.await_stream(J.start_ingest(spark, landing, path, f"{scratch}/ck"))

    def expected(messages):
        return [r for r in map(archive_row, messages.orderBy("msg_offset").collect()) if r is not None]

    def day(row):
        return row[6][:10] if row[6] and row[6].endswith("+0000") else None

    first, second = topic.where("msg_offset % 2 = 0"), topic.where("msg_offset % 2 = 1")
    ingest(first)
    before = _files_by_day(path)
    assert all(before[f"event_date={d}"] for d in backfilled)
    ar.backfill_days(spark, archive, path, backfilled)
    after = _files_by_day(path)
    assert {d for d in before if before[d] != after.get(d)} == {f"event_date={d}" for d in backfilled}
    ingest(second)

    kept = [r for r in expected(first) if day(r) not in backfilled]
    loaded = {(None, *r) for r in archive.collect() if day((None, *r)) in backfilled}
    got = ar.read_analytics(spark, path)
    assert_same_rows(got.drop("event_time", "event_date").collect(), kept + list(loaded) + expected(second))
    dates = got.where("timestamp LIKE '%+0000'").select("event_date", F.expr("try_cast(left(timestamp, 10) AS DATE)"))
    assert all(stored == expected_date for stored, expected_date in dates.collect())


def test_compaction_of_the_archive_a_stream_made(spark, odd_dir, scratch):
    source = f"{odd_dir}/enriched_messages.parquet"
    table = f"sessionflow_test_ns.streamed_{os.path.basename(scratch).replace('-', '_')}"

    def archive(checkpoint):
        J.await_stream(J.start_archive(spark, source, f"{scratch}/a", f"{scratch}/q", checkpoint, table=table))

    archive(f"{scratch}/ck1")
    distinct = spark.table(table).drop("writer_id", "batch_id").distinct().count()
    archive(f"{scratch}/ck2")
    total = spark.table(table).count()
    old = ar.compact_table(spark, table)
    assert spark.table(table).count() == distinct < total == spark.table(old).count()
    archive(f"{scratch}/ck3")
    assert spark.table(table).count() == distinct + total // 2


def test_geo_lookup_is_broadcast_without_python(spark, small_dir):
    plan = rt.enrich_sessions_batch(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    geo = read_geo(spark, small_dir)
    doubled = geo.unionByName(geo)
    from sessionflow.operators.enrich import lookup_country
    from sessionflow.operators.messages import valid_sessions

    v = valid_sessions(rt.messages(spark, small_dir))
    assert lookup_country(v, doubled).count() == v.count()


def test_live_minutes_with_watermark_finalise(spark, odd_dir, scratch):
    src = f"{odd_dir}/enriched_messages.parquet"
    agg = J.minute_status_counts(read_topic(spark, src, stream=True), watermark="1 minute")
    q = (agg.writeStream.outputMode("append").format("parquet").option("checkpointLocation", f"{scratch}/ck")
         .trigger(availableNow=True).start(f"{scratch}/out"))
    J.await_stream(q)
    final = {(r.minute_start, r.status): r.sessions for r in spark.read.parquet(f"{scratch}/out").collect()}
    full = {(r.minute_start, r.status): r.sessions for r in st.live_timeseries_stream(spark, odd_dir).collect()}
    assert final and set(final) <= set(full)
    assert all(full[k] == v for k, v in final.items())


def test_enrich_progress_reports_input(spark, scratch):
    landing = f"{scratch}/landing"
    _write_messages(spark, landing, 0, 40, bad_every=8)
    q = J.start_enrich(spark, landing, prepare_geo(default_geo(spark)), f"{scratch}/out", f"{scratch}/ck")
    J.await_stream(q)
    metrics = [p["observedMetrics"][J.INPUT_METRICS] for p in q.recentProgress if p["numInputRows"]]
    assert sum(m["rows_in"] for m in metrics) == 40 and max(m["last_offset"] for m in metrics) == 39


def test_ingest_restart_adds_nothing(spark, odd_dir, scratch):
    src = f"{odd_dir}/enriched_messages.parquet"
    for _ in range(2):
        J.await_stream(J.start_ingest(spark, src, f"{scratch}/t", f"{scratch}/ck"))
    from sessionflow.plans import processed_topic as pt

    assert spark.read.parquet(f"{scratch}/t").count() == pt.archive_rows_from_messages(spark, odd_dir).count()


def test_enrich_without_batch_cache_gives_same_rows(spark, scratch, odd_dir):
    geo = prepare_geo(read_geo(spark, odd_dir))
    src = f"{odd_dir}/session_messages.parquet"
    J.await_stream(J.start_enrich(spark, src, geo, f"{scratch}/a", f"{scratch}/cka", cache_batch=False))
    J.await_stream(J.start_enrich(spark, src, geo, f"{scratch}/b", f"{scratch}/ckb"))
    assert_same_rows(J.decode_enriched(read_topic(spark, f"{scratch}/a/topic")).collect(),
                     J.decode_enriched(read_topic(spark, f"{scratch}/b/topic")).collect())


def test_console_tap_prints_every_record(spark, scratch):
    landing, printed = f"{scratch}/landing", f"{scratch}/printed"
    _write_messages(spark, landing, 0, 50)

    def emit(record):
        with open(printed, "a") as file:
            file.write(record + "\n")

    J.await_stream(J.start_console_tap(read_topic(spark, landing, stream=True).select("msg_offset"), available_now=True, emit=emit))
    with open(printed) as file:
        assert sorted(json.loads(line)["msg_offset"] for line in file) == list(range(50))
