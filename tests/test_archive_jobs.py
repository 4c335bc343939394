"""Archive jobs whose results SQL does not pin down exactly: sketch estimates within their
error bounds, quantiles within their rank error, maintenance jobs' laws."""

import collections
import datetime
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from helpers import assert_same_rows
from oracle import archive_row
from sessionflow.plans import archive_reports as ar
from sessionflow.plans import processed_topic as pt
from sessionflow.plans import raw_topic as rt


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("folder absent")
    return path


@pytest.fixture(scope="module")
def archive_rows(folder):
    return pq.read_table(f"{folder}/session_archive.parquet").to_pylist()


def _event_time(text):
    if not isinstance(text, str) or not text.endswith("+0000"):
        return None
    try:
        return datetime.datetime.strptime(text[:-5], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def _within(est, exact, rel=0.05, small=40, slack=2):
    return abs(est - exact) <= (slack if exact < small else rel * exact)


def test_distinct_users_estimates(spark, folder, archive_rows):
    users = collections.defaultdict(set)
    rows = collections.Counter()
    for r in archive_rows:
        rows[r["country"]] += 1
        if r["user_id"] is not None:
            users[r["country"]].add(r["user_id"])
    got = {r.country: (r.users, r.rows) for r in ar.distinct_users_by_country(spark, folder).collect()}
    assert set(got) == set(rows)
    for c, (u, n) in got.items():
        assert n == rows[c] and _within(u, len(users[c])), (c, u, len(users[c]))


def test_daily_users_rollup(spark, folder, archive_rows):
    per_day, span = collections.defaultdict(set), collections.defaultdict(set)
    for r in archive_rows:
        t = _event_time(r["timestamp"])
        if t is None or r["user_id"] is None:
            continue
        per_day[(t.date(), r["country"])].add(r["user_id"])
        span[r["country"]].add(r["user_id"])
    got = {(r.event_date, r.country): r.users for r in ar.daily_distinct_users_rollup(spark, folder).collect()}
    expected = {**{k: len(v) for k, v in per_day.items()}, **{(None, c): len(v) for c, v in span.items()}}
    assert set(k for k, v in got.items() if v) == set(expected)
    for k, n in expected.items():
        assert _within(got[k], n), (k, got[k], n)


def test_user_overlap(spark, folder, archive_rows):
    a = {r["user_id"] for r in archive_rows if r["user_id"] is not None and r["status"] == "accepted"}
    b = {r["user_id"] for r in archive_rows if r["user_id"] is not None and r["status"] == "rejected"}
    got = ar.user_overlap_home_abroad(spark, folder).collect()[0]
    union = len(a | b)
    assert abs(got.accepted_users - len(a)) <= 0.05 * len(a) + 1
    assert abs(got.rejected_users - len(b)) <= 0.05 * len(b) + 1
    assert abs(got.both_users - len(a & b)) <= 0.05 * union + 1
    assert abs(got.only_accepted_users - len(a - b)) <= 0.05 * union + 1


def _rank_ok(values, estimate, p, tol):
    s = sorted(values)
    n = len(s)
    target = p * n
    ranks = [i + 1 for i, v in enumerate(s) if v == estimate]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tol * n + 1


def test_minute_quantiles(spark, folder, archive_rows):
    counts = collections.Counter()
    for r in archive_rows:
        t = _event_time(r["timestamp"])
        if t is not None:
            counts[t.replace(second=0)] += 1
    got = ar.minute_traffic_quantiles(spark, folder).collect()[0]
    vals = list(counts.values())
    assert got.minutes == len(vals) and got.max_sessions == max(vals)
    for p, est in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert _rank_ok(vals, est, p, 0.01), (p, est)


def test_event_lag_quantiles(spark, folder):
    lagged = rt.late_message_report(spark, folder, threshold_seconds=-1e18).select(
        F.to_date(F.col("msg_time")).alias("d"), "lag_seconds", "msg_time")
    rows = collections.defaultdict(list)
    for r in lagged.collect():
        rows[r.msg_time.astimezone(datetime.timezone.utc).date()].append(r.lag_seconds)
    got = rt.event_lag_quantiles(spark, folder).collect()
    assert {r.msg_date for r in got} == set(rows)
    for r in got:
        vals = rows[r.msg_date]
        assert r.rows == len(vals) and r.max_lag == max(vals)
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, est, p, 0.01), (r.msg_date, p, est)


def test_compaction_law(spark, folder, archive_rows):
    got = ar.archive_dedup_compaction(spark, folder).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert_same_rows(got, list({tuple(r.values()) for r in archive_rows}))


def test_compact_table_swaps_location(spark, folder, scratch):
    path = f"{scratch}/archive"
    src = spark.read.parquet(f"{folder}/session_archive.parquet")
    src.write.parquet(path)
    name = f"sessionflow_test_ns.archive_{os.path.basename(scratch).replace('-', '_')}"
    spark.sql("CREATE NAMESPACE IF NOT EXISTS sessionflow_test_ns")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    old = ar.compact_table(spark, name)
    assert spark.table(name).count() == src.distinct().count()
    assert spark.table(old).count() == spark.read.parquet(path).count() == src.count()
    ar.compact_table(spark, name)
    assert spark.table(name).count() == src.distinct().count()


def test_merge_adds_only_new_sessions_once(spark, folder, archive_rows, scratch):
    path = f"{scratch}/archive"
    archive = spark.read.parquet(f"{folder}/session_archive.parquet")
    archive.write.parquet(path)
    messages = pt.processed(spark, folder)
    added = pt.merge_into_archive(spark, path, messages)
    merged = pt.read_merged(spark, path)
    assert merged.count() == archive.count() + added
    assert pt.merge_into_archive(spark, path, messages) == 0

    held = {r["session_id"] for r in archive_rows}
    expected = [tuple(r.values()) for r in archive_rows]
    for message in messages.orderBy("msg_offset").collect():
        row = archive_row(message)
        if row is not None and (row[1] is None or row[1] not in held):
            held.add(row[1])
            expected.append(row[1:])
    assert_same_rows(merged.drop("msg_offset").collect(), expected)
    assert_same_rows(pt.archive_merge_new_sessions(spark, folder).collect(), expected)


def test_quarantines_and_fail_mode(spark, folder, scratch):
    rt.validate_session_messages(spark, folder, quarantine=f"{scratch}/raw")
    raw = spark.read.parquet(f"{scratch}/raw")
    bad = rt.valid_sessions(rt.messages(spark, folder)).select("msg_offset")
    every = rt.messages(spark, folder).select("msg_offset")
    assert_same_rows(raw.select("msg_offset").collect(), every.exceptAll(bad).collect())
    assert raw.where("reason IS NULL").isEmpty()
    first = raw.agg(F.min("msg_offset")).first()[0]
    with pytest.raises(ValueError, match=f"offset {first}:"):
        rt.validate_session_messages(spark, folder, on_error="fail")

    pt.archive_rows_from_messages(spark, folder, f"{scratch}/processed")
    messages = pt.processed(spark, folder).collect()
    assert_same_rows(spark.read.parquet(f"{scratch}/processed").select("msg_offset").collect(),
                     [(m.msg_offset,) for m in messages if archive_row(m) is None])


def test_relabel_and_classify(spark, folder, archive_rows):
    relabelled = ar.relabel_archive(spark, folder).collect()
    assert len(relabelled) == len(archive_rows)
    assert all((r.status == "accepted") == ("Greece" in r.country) for r in relabelled)
    classified = ar.classify_status(spark, folder).collect()
    assert_same_rows(classified, [(r["session_id"], r["country"],
                                   "accepted" if r["country"] and "Greece" in r["country"] else "rejected")
                                  for r in archive_rows])


def test_forecast_shape(spark, folder):
    f = ar.traffic_forecast(spark, folder).collect()
    assert f and all(r.low <= r.forecast_sessions <= r.high for r in f)
    assert len({r.hour_start for r in f}) == 24
    assert len(f) == len({(r.hour_start, r.status) for r in f}) == 24 * len({r.status for r in f})


def test_sessions_sql_runs_any_query(spark, folder):
    out = ar.sessions_sql(spark, folder, "SELECT status, count(*) AS n FROM sessions GROUP BY status").collect()
    assert sum(r.n for r in out) == spark.read.parquet(f"{folder}/session_archive.parquet").count()


def test_infer_archive_schema(spark, folder):
    import json

    counts = collections.Counter()
    first_offset = None
    for m in sorted(pq.read_table(f"{folder}/enriched_messages.parquet").to_pylist(), key=lambda m: m["msg_offset"]):
        try:
            o = json.loads(m["value"])
        except ValueError:
            continue
        if isinstance(o, dict):
            first_offset = m["msg_offset"] if first_offset is None else first_offset
            counts.update(set(o))
    got = {r.field: r for r in pt.infer_archive_schema(spark, folder).collect()}
    assert {k: r.messages for k, r in got.items()} == dict(counts)
    assert got["timestamp"].data_type == "STRING" and got["timestamp"].first_type == "STRING"
    assert got["latitude"].data_type == "DOUBLE" and got["session_id"].data_type == "STRING"
    assert all(r.in_first_message == (r.first_offset == first_offset) for r in got.values())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_flat_mean_on_held_out_day(spark, data_root, scale):
    from sessionflow.functions.times import utc_date, utc_hour_start
    from sessionflow.operators import analytics as A

    rows = A.with_event_time(spark.read.parquet(f"{data_root}/{scale}/session_archive.parquet"))
    rows = rows.where("event_time IS NOT NULL").withColumn("d", utc_date(F.col("event_time")))
    last = rows.agg(F.max("d")).first()[0]
    history = rows.where(F.col("d") < F.lit(last))
    forecast = {(r.hour_start, r.status): r.forecast_sessions for r in A.hourly_forecast(history).collect()}
    actual = {(r.h, r.status): r.n for r in rows.where(F.col("d") == F.lit(last))
              .groupBy(utc_hour_start(F.col("event_time")).alias("h"), "status").count()
              .withColumnRenamed("count", "n").collect()}
    days = history.select("d").distinct().count()
    flat = {r.status: r["count"] / days / 24 for r in history.groupBy("status").count().collect()}
    keys = set(forecast) | set(actual)
    mae = sum(abs(forecast.get(k, 0) - actual.get(k, 0)) for k in keys) / len(keys)
    mae_flat = sum(abs(flat.get(k[1], 0) - actual.get(k, 0)) for k in keys) / len(keys)
    assert mae <= mae_flat


def test_write_relabelled_table(spark, folder, scratch):
    target = f"{scratch}/relabelled"
    rows = ar.relabel_archive(spark, folder, target).collect()
    assert_same_rows(spark.read.parquet(target).collect(), rows)
    places = {}
    for g in sorted(pq.read_table(f"{folder}/geo_points.parquet").to_pylist(), key=lambda g: g["place_id"]):
        places.setdefault((g["lat"], g["lon"]), (g["country"], g["country_code"]))
    for r in rows:
        key = None if None in (r.latitude, r.longitude) else (round(r.latitude, 4), round(r.longitude, 4))
        assert (r.country, r.country_code) == places.get(key, ("Unknown", "Unknown"))
    with pytest.raises(AnalysisException):
        ar.relabel_archive(spark, folder, target)


def test_processing_freshness(spark, folder):
    import json

    hours = collections.defaultdict(list)
    for m in pq.read_table(f"{folder}/enriched_messages.parquet").to_pylist():
        try:
            o = json.loads(m["value"])
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        t = _event_time(o.get("timestamp"))
        if t is None:
            continue
        msg = m["msg_time"].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        hours[msg.replace(minute=0, second=0, microsecond=0)].append((msg - t).total_seconds())
    got = pt.processing_freshness(spark, folder).collect()
    assert {r.hour_start for r in got} == set(hours)
    for r in got:
        vals = hours[r.hour_start]
        assert r.messages == len(vals) and abs(r.max_delay - max(vals)) < 1e-6
        assert _rank_ok(vals, r.p50_delay, 0.5, 0.01) and _rank_ok(vals, r.p90_delay, 0.9, 0.01)


def test_backfilled_days_hold_each_distinct_row_once(spark, folder, archive_rows):
    kept, chosen = [], set()
    for r in archive_rows:
        time = _event_time(r["timestamp"])
        row = (*r.values(), time, time and time.date())
        if str(row[-1]) in ar.DEFAULT_BACKFILL_DAYS:
            chosen.add(row)
        else:
            kept.append(row)
    assert_same_rows(ar.backfill_analytics_days(spark, folder).collect(), kept + list(chosen))
