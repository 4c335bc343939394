"""Streaming jobs run as bounded runs over topic dumps in a data folder.

Each job streams its input with ``availableNow`` (process everything available, then
stop), waits for the query to end cleanly, and returns a batch read of what the sinks
hold. State, checkpoints and sink tables go to a fresh folder under the session's
``spark.checkpoint.dir``. Pointed at a live topic with ``available_now=False`` the same
``sessionflow.streaming.jobs`` functions run continuously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.enrich import prepare_geo
from sessionflow.operators.messages import ANALYTICS_SCHEMA, ARCHIVE_COLUMNS, SESSION_COLUMNS
from sessionflow.operators.rollups import ROLLUP_SCHEMA, summarize_spans
from sessionflow.operators.senders import heavy_senders
from sessionflow.plans.archive_reports import backfill_days, read_analytics
from sessionflow.sources.dated_table import DatedTable
from sessionflow.sources.geo import read_geo
from sessionflow.sources.tables import ReplaySafeAppend, ensure_table, read_appended, read_table, table_path, work_dir
from sessionflow.sources.topics import read_topic
from sessionflow.streaming import jobs as J


def _raw(data_dir: str) -> str:
    return table_path(data_dir, "session_messages")


def _processed(data_dir: str) -> str:
    return table_path(data_dir, "enriched_messages")


def enrich_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw topic through enrichment into a processed topic (with quarantine,
    checkpoint and console tap); returns the processed topic decoded."""
    base = work_dir(spark, "enrich")
    q = J.start_enrich(spark, _raw(data_dir), prepare_geo(read_geo(spark, data_dir)), base,
                       f"{base}/_checkpoint", tap=True)
    J.await_stream(q)
    return J.decode_enriched(read_topic(spark, f"{base}/topic"))


def archive_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed topic into the session archive table (created with its
    namespace on first use); returns the archive rows."""
    base = work_dir(spark, "archive")
    table = f"sessionflow_archive.sessions_{base.rsplit('-', 1)[-1]}"
    q = J.start_archive(spark, _processed(data_dir), f"{base}/archive", f"{base}/quarantine",
                        f"{base}/_checkpoint", table=table)
    J.await_stream(q)
    return spark.table(table).select("msg_offset", *ARCHIVE_COLUMNS)


# Fields that producers have come to send besides a session's own.
ADDED_FIELDS = "referrer STRING, user_agent STRING, place_label STRING, app STRUCT<version: STRING, build: BIGINT, tags: ARRAY<BIGINT>>"


def archive_evolve_schema(spark: SparkSession, data_dir: str, added: str = ADDED_FIELDS) -> DataFrame:
    """An archive table that holds the session archive, gets columns for ``added`` message
    fields, and goes on being fed from the processed topic; returns the table."""
    base = work_dir(spark, "evolve")
    path, table = f"{base}/archive", f"sessionflow_archive.evolved_{base.rsplit('-', 1)[-1]}"
    ensure_table(spark, table, J.ARCHIVE_TABLE_SCHEMA + ", writer_id STRING, batch_id BIGINT", path, ("writer_id", "batch_id"))
    held = read_table(spark, data_dir, "session_archive").select(F.lit(None).cast("long").alias("msg_offset"), *ARCHIVE_COLUMNS)
    ReplaySafeAppend(path, "load", J.ARCHIVE_TABLE_SCHEMA, table=table)(held, 0)
    J.await_stream(J.start_archive(spark, _processed(data_dir), path, f"{base}/quarantine", f"{base}/_checkpoint", table=table, added=added))
    return spark.table(table).drop("msg_offset", "writer_id", "batch_id")


def ingest_analytics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the processed topic into a date-partitioned analytics table; returns it."""
    base = work_dir(spark, "ingest")
    q = J.start_ingest(spark, _processed(data_dir), f"{base}/sessions", f"{base}/_checkpoint")
    J.await_stream(q)
    return read_analytics(spark, f"{base}/sessions")


def maintain_analytics_table(spark: SparkSession, data_dir: str, days: Sequence[str] = ("2026-03-14", "2026-03-16")) -> DataFrame:
    """One analytics table through its life: fed from the processed topic, the chosen days
    replaced from the archive, compacted, and fed on from where the stream stopped."""
    base = work_dir(spark, "maintain")
    path, checkpoint = f"{base}/sessions", f"{base}/_checkpoint"
    J.await_stream(J.start_ingest(spark, _processed(data_dir), path, checkpoint))
    backfill_days(spark, read_table(spark, data_dir, "session_archive"), path, days)
    DatedTable(spark, path, ANALYTICS_SCHEMA).compact([checkpoint])
    J.await_stream(J.start_ingest(spark, _processed(data_dir), path, checkpoint))
    return read_analytics(spark, path).drop("msg_offset")


def analytics_rollup_stream(spark: SparkSession, data_dir: str, spans: Sequence[int] = (1, 7)) -> DataFrame:
    """Active users, sessions and delays for each day and the days before it, from a small
    table of daily rollups that the processed topic feeds."""
    base = work_dir(spark, "rollup")
    J.await_stream(J.start_rollup(spark, _processed(data_dir), f"{base}/days", f"{base}/_checkpoint"))
    return summarize_spans(read_appended(spark, f"{base}/days", schema=ROLLUP_SCHEMA), spans)


def latest_user_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest session by event time, kept up to date from the processed topic.
    Late and replayed messages never replace a newer session."""
    base = work_dir(spark, "latest-sessions")
    q = J.start_aggregate(J.latest_sessions(read_topic(spark, _processed(data_dir), stream=True)), f"{base}/sessions", f"{base}/_checkpoint")
    J.await_stream(q)
    latest = J.greatest_per_key(spark.read.parquet(f"{base}/sessions"), ["user_id"], ["event_time", "msg_offset"])
    return latest.select("user_id", "session_id", "device_type", "country", "status", "event_time", "msg_offset")


def heavy_senders_stream(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Users who send at least ``share`` of the raw messages, listed anew after each micro-batch.
    The stream's state is one sketch, however many users there are."""
    base = work_dir(spark, "heavy-senders")
    J.await_stream(J.start_aggregate(heavy_senders(read_topic(spark, _raw(data_dir), stream=True), share), f"{base}/senders", f"{base}/_checkpoint"))
    return J.latest_per_key(spark.read.parquet(f"{base}/senders"), []).select(F.inline("senders"), "total").select("user_id", "messages", "total")


def live_timeseries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute session counts by status, kept up to date from the processed topic."""
    base = work_dir(spark, "live-minutes")
    agg = J.minute_status_counts(read_topic(spark, _processed(data_dir), stream=True))
    q = J.start_aggregate(agg, f"{base}/chart", f"{base}/_checkpoint")
    J.await_stream(q)
    return J.latest_per_key(spark.read.parquet(f"{base}/chart"), ["minute_start", "status"])


def live_breakdown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running session counts by country and status while raw messages are enriched."""
    base = work_dir(spark, "live-breakdown")
    agg = J.country_status_counts(read_topic(spark, _raw(data_dir), stream=True),
                                  prepare_geo(read_geo(spark, data_dir)))
    q = J.start_aggregate(agg, f"{base}/counts", f"{base}/_checkpoint")
    J.await_stream(q)
    return J.latest_per_key(spark.read.parquet(f"{base}/counts"), ["country", "status"])


def run_session_stages(spark: SparkSession, data_dir: str,
                       stages: Sequence[str] = ("enrich", "archive")) -> DataFrame:
    """Run the enrich and/or archive stage as bounded streams, chained through the
    processed topic when both run; returns the archive (or, for enrich alone, the
    processed topic decoded). A failed stage raises."""
    chosen = [s for s in ("enrich", "archive") if s in stages]
    if not chosen or len(chosen) != len(set(stages)):
        raise ValueError("stages must be 'enrich', 'archive' or both")
    base = work_dir(spark, "stages")
    processed = _processed(data_dir)
    if "enrich" in chosen:
        q = J.start_enrich(spark, _raw(data_dir), prepare_geo(read_geo(spark, data_dir)), f"{base}/enrich",
                           f"{base}/_checkpoint_enrich")
        J.await_stream(q)
        processed = f"{base}/enrich/topic"
        if chosen == ["enrich"]:
            return J.decode_enriched(read_topic(spark, processed)).select(*SESSION_COLUMNS)
    q = J.start_archive(spark, processed, f"{base}/archive", f"{base}/quarantine", f"{base}/_checkpoint_archive")
    J.await_stream(q)
    return read_appended(spark, f"{base}/archive", list(ARCHIVE_COLUMNS), J.ARCHIVE_TABLE_SCHEMA)


def fan_out_enriched_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every enriched row to the processed topic, the archive table and a console
    tap in one micro-batch pass; returns the archive rows."""
    base = work_dir(spark, "fan-out")
    q = J.start_enrich(spark, _raw(data_dir), prepare_geo(read_geo(spark, data_dir)), base,
                       f"{base}/_checkpoint", archive=True, tap=True)
    J.await_stream(q)
    return read_appended(spark, f"{base}/archive", ["msg_offset", *SESSION_COLUMNS], J.ARCHIVE_TABLE_SCHEMA)


def stream_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the enrichment stream with a per-batch audit table; returns the audit rows."""
    base = work_dir(spark, "audit")
    q = J.start_enrich(spark, _raw(data_dir), prepare_geo(read_geo(spark, data_dir)), base,
                       f"{base}/_checkpoint", audit=True)
    J.await_stream(q)
    return read_appended(spark, f"{base}/audit", ["batch_id", "rows_in", "rows_out", "rows_bad"], J.AUDIT_SCHEMA)


def dedupe_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched raw messages with resent and replayed copies dropped: per session id the
    message with the smallest offset; messages without a session id all kept."""
    base = work_dir(spark, "dedupe")
    geo = prepare_geo(read_geo(spark, data_dir))
    keyed, no_id = J.first_arrivals(read_topic(spark, _raw(data_dir), stream=True), geo)
    q1 = J.start_aggregate(keyed, f"{base}/first", f"{base}/_checkpoint_first")
    w = no_id.writeStream.format("parquet").option("checkpointLocation", f"{base}/_checkpoint_no_id")
    q2 = w.trigger(availableNow=True).start(f"{base}/no_id")
    try:
        J.await_stream(q1)
        J.await_stream(q2)
    finally:
        q1.stop()
        q2.stop()
    firsts = J.latest_per_key(spark.read.parquet(f"{base}/first"), ["session_id"]).select("row.*")
    cols = ["msg_offset", *SESSION_COLUMNS]
    return firsts.select(*cols).unionByName(spark.read.parquet(f"{base}/no_id").select(*cols))


__all__ = [
    "analytics_rollup_stream", "archive_enriched_stream", "archive_evolve_schema", "dedupe_session_stream", "enrich_session_stream", "fan_out_enriched_stream",
    "heavy_senders_stream", "ingest_analytics_stream", "latest_user_session_stream", "live_breakdown_stream", "live_timeseries_stream",
    "maintain_analytics_table", "run_session_stages", "stream_batch_audit",
]
