"""Structured Streaming jobs: enrichment, archiving, analytics ingestion and live
aggregates, built from the batch operators.

Sinks are replay-safe. Multi-output stages write in ``foreachBatch``: each output goes
to its own ``writer_id=/batch_id=`` partition with dynamic partition overwrite, so a
micro-batch replayed after a crash replaces what it wrote instead of adding to it. The
writer id is the stream's own id, which its checkpoint keeps.
Live aggregates run in update mode into a changelog table; the current value of a key is
its row from the latest batch (``latest_per_key``), or that of its latest event
(``greatest_per_key``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sessionflow.functions.json_fields import is_object, json_text_only
from sessionflow.functions.times import utc_minute_start, utc_text_to_instant
from sessionflow.operators.enrich import HOME_MARKET, enrich_sessions, lookup_country, status_of
from sessionflow.operators.messages import (
    ANALYTICS_SCHEMA,
    ARCHIVE_COLUMNS,
    SESSION_COLUMNS,
    analytics_rows,
    archive_rows,
    encode_sessions,
    extra_fields,
    parse_messages,
    valid_sessions,
    validate_sessions,
)
from sessionflow.operators.rollups import ROLLUP_SCHEMA, daily_rollup, timed_messages
from sessionflow.sources.dated_table import DatedTable
from sessionflow.sources.lookup_versions import LookupVersions
from sessionflow.sources.tables import ReplaySafeAppend, SchemaMismatch, add_table_columns, ensure_table, read_appended, spread, stream_id
from sessionflow.sources.topics import TOPIC_SCHEMA, print_records, read_topic, write_topic

# Schema of the processed topic's JSON messages, as the enrichment writes them.
ENRICHED_JSON_SCHEMA = (
    "session_id STRING, user_id STRING, device_type STRING, latitude DOUBLE, longitude DOUBLE, "
    "timestamp STRING, country STRING, country_code STRING, status STRING"
)

# Rows appended to the session archive by the streaming stages.
ARCHIVE_TABLE_SCHEMA = "msg_offset BIGINT, " + (
    "session_id STRING, user_id STRING, device_type STRING, latitude DOUBLE, longitude DOUBLE, "
    "timestamp STRING, country STRING, country_code STRING, status STRING"
)
QUARANTINE_SCHEMA = "msg_offset BIGINT, msg_partition INT, msg_time TIMESTAMP, value STRING, reason STRING"
AUDIT_SCHEMA = "batch_id BIGINT, rows_in BIGINT, rows_out BIGINT, rows_bad BIGINT"
ATTEMPT_SCHEMA = "batch_id BIGINT, attempt INT, outcome STRING, error STRING, rows_in BIGINT, rows_out BIGINT"

# Name of the observed input metrics of the enrichment stream.
INPUT_METRICS = "enrich_input"


def await_stream(query: StreamingQuery) -> None:
    """Wait for a bounded (availableNow) query to finish; raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def decode_enriched(topic: DataFrame) -> DataFrame:
    """Processed-topic rows written by the enrichment back to typed columns."""
    parsed = topic.select("msg_offset", F.from_json("value", ENRICHED_JSON_SCHEMA).alias("_e"))
    return parsed.select("msg_offset", "_e.*")


def _with_version(extras: Column, version: Column) -> Column:
    """``extras`` with the lookup's version in place of any incoming field of that name."""
    others = F.map_filter(extras, lambda name, _: name != "lookup_version")
    return F.map_concat(others, F.create_map(
        F.lit("lookup_version"), F.coalesce(version.cast("variant"), F.parse_json(F.lit("null")))))


class EnrichBatch:
    """``foreachBatch`` body of the enrichment stage.

    Per micro-batch: write enriched JSON messages with their extra fields to the
    processed topic, quarantine invalid messages with their reason, and optionally
    append enriched rows to an archive table, append an audit row and print a console
    tap. Every write is replay-safe. The processed topic comes last, so that it gets nothing
    of a batch that fails. With ``on_error="fail"`` a batch holding an invalid message fails
    the query instead. ``geo`` is a prepared lookup, or one that changes (``LookupVersions``):
    then messages carry their ``lookup_version`` as an extra field.

    With ``cache_batch`` (the default) the validated batch is persisted once and every
    sink reads it, so the source is read and parsed once per batch. Without it each sink
    recomputes its part from the source, which gives the same rows; that can pay off
    for cheap-to-read file topics whose parsed rows are bulky to cache.
    """

    def __init__(self, geo: DataFrame | LookupVersions, topic_path: str | None, quarantine_path: str,
                 topic_fmt: str = "parquet", archive_path: str | None = None, audit_path: str | None = None,
                 tap: bool = False, on_error: str = "quarantine", accept: Sequence[str] = HOME_MARKET,
                 cache_batch: bool = True, count_rows: bool = False):
        if on_error not in ("quarantine", "fail"):
            raise ValueError("on_error must be 'quarantine' or 'fail'")
        self.geo = geo
        self.topic_path = topic_path
        self.topic_fmt = topic_fmt
        self.quarantine = ReplaySafeAppend(quarantine_path, schema=QUARANTINE_SCHEMA)
        self.archive = ReplaySafeAppend(archive_path, schema=ARCHIVE_TABLE_SCHEMA) if archive_path else None
        self.audit = ReplaySafeAppend(audit_path, schema=AUDIT_SCHEMA) if audit_path else None
        self.tap = tap
        self.on_error = on_error
        self.accept = tuple(accept)
        self.cache_batch = cache_batch
        self.count_rows = count_rows

    def __call__(self, batch: DataFrame, batch_id: int) -> int | None:
        """Write one batch; returns its number of enriched rows with ``count_rows``."""
        checked = validate_sessions(extra_fields(spread(batch.select(*TOPIC_SCHEMA.fieldNames()))))
        # Only quarantined messages need their text again.
        staged = checked.withColumn("value", F.when(~F.col("valid"), F.col("value")))
        if self.cache_batch:
            staged = staged.persist()
        try:
            bad = staged.where(~F.col("valid")).select(*TOPIC_SCHEMA.fieldNames(), "reason")
            if self.on_error == "fail":
                first = bad.orderBy("msg_offset").limit(1).collect()
                if first:
                    raise ValueError(f"invalid session message at offset {first[0]['msg_offset']}: "
                                     f"{first[0]['reason']}")
            good, geo = staged.where(F.col("valid")).drop("reason", "valid", "corrupt"), self.geo
            if isinstance(geo, LookupVersions):
                good, geo = geo.match(good)
                good = good.withColumn("_extras", _with_version(F.col("_extras"), F.col("lookup_version")))
            enriched = enrich_sessions(good, None, self.accept, prepared=geo,
                                       keep=("msg_offset", "msg_partition", "msg_time"))
            self.quarantine(bad, batch_id)
            if self.archive is not None:
                self.archive(enriched.select("msg_offset", *SESSION_COLUMNS), batch_id)
            if self.audit is not None:
                counts = staged.agg(
                    F.count(F.lit(1)).alias("rows_in"),
                    F.count_if(F.col("valid")).cast("bigint").alias("rows_out"),
                    F.count_if(~F.col("valid")).cast("bigint").alias("rows_bad"),
                )
                self.audit(counts.select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "*"), batch_id)
            if self.topic_path is not None:
                write_topic(encode_sessions(enriched), self.topic_path, fmt=self.topic_fmt,
                            batch_id=batch_id, writer_id=stream_id(batch.sparkSession))
            if self.tap:
                print_records(enriched.select("msg_offset", *SESSION_COLUMNS))
            return staged.where(F.col("valid")).count() if self.count_rows else None
        finally:
            if self.cache_batch:
                staged.unpersist()


class RetriedBatch:
    """``foreachBatch`` body that rides out failed writes of another one, ``body``, which must
    be safe to repeat, and records each attempt with its error in a table at ``path``.

    After ``failures`` failed attempts at a batch, the next failure stops the stream with its
    error. A restarted stream tries the batch anew and counts its attempts on. ``rows_out``
    of a committed attempt is what ``body`` returns, the number of rows it wrote.
    """

    def __init__(self, body: Callable[[DataFrame, int], int | None], path: str, failures: int = 2):
        self.body, self.path, self.failures = body, path, failures
        self.append = ReplaySafeAppend(path, schema=ATTEMPT_SCHEMA, partition_by=("attempt",))
        self.restarted = True

    def _failed_before(self, spark: SparkSession, batch_id: int) -> int:
        """Failed attempts at a batch by earlier runs, which only the first batch of a run can have."""
        if not self.restarted:
            return 0
        self.restarted = False
        stored = read_appended(spark, self.path, ["writer_id", "batch_id", "outcome"], "writer_id STRING, batch_id BIGINT, outcome STRING")
        own = (F.col("writer_id") == stream_id(spark)) & (F.col("batch_id") == batch_id)
        return stored.where(own & (F.col("outcome") == "failed")).count()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, rows_in = batch.sparkSession, batch.count()
        before = self._failed_before(spark, batch_id)
        for failed in range(self.failures + 1):
            problem, rows_out = None, 0
            try:
                rows_out = self.body(batch, batch_id)
            except Exception as error:
                problem = error
            outcome = "committed" if problem is None else "failed"
            attempt = (batch_id, before + failed + 1, outcome, None if problem is None else str(problem), rows_in, rows_out)
            self.append(spark.createDataFrame([attempt], ATTEMPT_SCHEMA).coalesce(1), batch_id)
            if problem is None:
                return
        raise problem


def start_enrich(spark: SparkSession, source: str, geo: DataFrame | LookupVersions, out_dir: str, checkpoint: str,
                 source_fmt: str = "parquet", topic_fmt: str = "parquet", available_now: bool = True,
                 trigger_interval: str = "1 second", archive: bool = False, audit: bool = False,
                 tap: bool = False, on_error: str = "quarantine",
                 source_options: dict[str, str] | None = None, cache_batch: bool = True,
                 failures: int | None = None) -> StreamingQuery:
    """Start the enrichment stage: raw topic ``source`` to the processed topic
    ``out_dir/topic``, quarantine ``out_dir/quarantine`` (plus ``out_dir/archive`` and
    ``out_dir/audit`` when asked). ``geo`` should be a prepared lookup (``prepare_geo``) or
    ``LookupVersions``. With ``failures``, so many failed writes of a batch are ridden out and
    every attempt is recorded in ``out_dir/attempts`` (``RetriedBatch``)."""
    stream = read_topic(spark, source, stream=True, fmt=source_fmt, options=source_options)
    # Per-batch input counts in the query's progress (``observedMetrics``) for monitoring.
    stream = stream.observe(INPUT_METRICS, F.count(F.lit(1)).alias("rows_in"),
                            F.max("msg_offset").alias("last_offset"))
    body = EnrichBatch(
        geo, f"{out_dir}/topic", f"{out_dir}/quarantine", topic_fmt,
        archive_path=f"{out_dir}/archive" if archive else None,
        audit_path=f"{out_dir}/audit" if audit else None,
        tap=tap, on_error=on_error,
        cache_batch=cache_batch, count_rows=failures is not None,
    )
    if failures is not None:
        body = RetriedBatch(body, f"{out_dir}/attempts", failures)
    w = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


class ArchiveBatch:
    """``foreachBatch`` body of the archive stage: processed messages to archive rows
    appended once per batch; unparseable messages to quarantine."""

    def __init__(self, archive_path: str, quarantine_path: str, table: str | None = None, added: StructType | None = None):
        self.added = added or StructType()
        schema = StructType([*StructType.fromDDL(ARCHIVE_TABLE_SCHEMA), *self.added])
        self.archive = ReplaySafeAppend(archive_path, schema=schema, table=table)
        self.quarantine = ReplaySafeAppend(quarantine_path, schema=QUARANTINE_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, bad = archive_rows(spread(batch.select(*TOPIC_SCHEMA.fieldNames())), self.added)
        self.archive(rows.select("msg_offset", *ARCHIVE_COLUMNS, *self.added.names), batch_id)
        self.quarantine(bad, batch_id)


def start_archive(spark: SparkSession, source: str, archive_path: str, quarantine_path: str, checkpoint: str,
                  table: str | None = None, source_fmt: str = "parquet", available_now: bool = True,
                  trigger_interval: str = "10 seconds", added: str | None = None) -> StreamingQuery:
    """Start the archive stage. With ``table`` (``namespace.name``) the archive is also
    registered in the catalog, namespace included, on first use and reused afterwards.

    ``added`` declares further message fields to archive, such as ``referrer STRING``. The
    table gets the columns it lacks; rows archived before have null there.
    """
    fields = StructType.fromDDL(added) if added else None
    if table is not None:
        ensure_table(spark, table, ARCHIVE_TABLE_SCHEMA + ", writer_id STRING, batch_id BIGINT", archive_path,
                     partition_by=("writer_id", "batch_id"))
        if fields is not None:
            add_table_columns(spark, table, fields)
    stream = read_topic(spark, source, stream=True, fmt=source_fmt)
    body = ArchiveBatch(archive_path, quarantine_path, table, fields)
    w = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


class IngestBatch:
    """``foreachBatch`` body of the analytics ingestion: processed messages to rows with
    their event time, appended once per batch under their UTC ``event_date``."""

    def __init__(self, table: DatedTable):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows, _ = archive_rows(spread(batch.select(*TOPIC_SCHEMA.fieldNames())))
        self.table.append(analytics_rows(rows.select("msg_offset", *ARCHIVE_COLUMNS)), batch_id)


def start_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str, source_fmt: str = "parquet",
                 available_now: bool = True, trigger_interval: str = "1 minute") -> StreamingQuery:
    """Keep an analytics table (``DatedTable``) partitioned by ``event_date`` fed from the processed
    topic. A replayed batch replaces its own rows; rows without an event time land in the
    null partition. Between runs, days can be backfilled and the table compacted."""
    stream = read_topic(spark, source, stream=True, fmt=source_fmt)
    body = IngestBatch(DatedTable(spark, table_path, ANALYTICS_SCHEMA))
    w = stream.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


class RollupBatch:
    """``foreachBatch`` body that adds each batch's daily rollup to a small table, once."""

    def __init__(self, path: str):
        self.append = ReplaySafeAppend(path, schema=ROLLUP_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.append(daily_rollup(timed_messages(spread(batch))), batch_id)


def start_rollup(spark: SparkSession, source: str, path: str, checkpoint: str, source_fmt: str = "parquet",
                 available_now: bool = True, trigger_interval: str = "1 minute") -> StreamingQuery:
    """Keep a table of daily rollups fed from the processed topic; late messages count on their event's day."""
    stream = read_topic(spark, source, stream=True, fmt=source_fmt)
    w = stream.writeStream.foreachBatch(RollupBatch(path)).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


def start_console_tap(stream: DataFrame, available_now: bool = False, trigger_interval: str = "1 second",
                      emit: Callable[[str], None] = print) -> StreamingQuery:
    """Print every record of ``stream`` where it is processed (a console tap beside the
    real sinks; it keeps no checkpoint and is for watching only)."""
    w = stream.writeStream.foreachBatch(lambda batch, _: print_records(batch, emit))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


# ---------------------------------------------------------------- live aggregates

class ChangelogSink:
    """``foreachBatch`` body for update-mode aggregates: each batch's changed rows are
    appended under its batch id (replay-safe); the current table is ``latest_per_key``."""

    def __init__(self, path: str):
        self.append = ReplaySafeAppend(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.append(batch.withColumn("written_at", F.current_timestamp()), batch_id)


def latest_per_key(changelog: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current rows of a changelog: per key, the row of its writer's latest batch.

    Batches are numbered by each stream for itself. Where a stream with a new checkpoint has
    counted anew, its row stands, as it was written last.
    """
    values = [c for c in changelog.columns if c not in (*keys, "writer_id", "batch_id", "written_at")]
    row = F.struct("written_at", F.struct(*values).alias("row"))
    newest = changelog.groupBy(*keys, "writer_id").agg(F.max_by(row, "batch_id").alias("_v"))
    latest = newest.groupBy(*keys).agg(F.max_by("_v.row", "_v.written_at").alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def greatest_per_key(changelog: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is greatest in ``order``, whichever batch or stream wrote it."""
    values = [c for c in changelog.columns if c not in (*keys, "writer_id", "batch_id", "written_at")]
    greatest = changelog.groupBy(*keys).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_v"))
    return greatest.select(*keys, "_v.*")


def start_aggregate(agg: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                    trigger_interval: str = "5 seconds") -> StreamingQuery:
    """Run a streaming aggregate in update mode into a changelog table at ``path``."""
    w = (
        agg.writeStream.outputMode("update")
        .foreachBatch(ChangelogSink(path))
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger_interval)
    return w.start()


def minute_status_counts(processed: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per UTC minute of the processed messages' event time and status text: sessions.
    Messages that are not objects or whose timestamp is not UTC text are left out.

    Without ``watermark`` every row counts however late it arrives, and the state keeps
    one row per (minute, status) ever seen. With a delay such as ``"2 days"``, minutes
    older than the watermark are finalised and their state dropped; rows later than that
    are then left out.
    """
    parsed = parse_messages(processed.select("value"), ("timestamp", "status")).select(F.col("_parsed").alias("_p"))
    ts = utc_text_to_instant(json_text_only(F.col("_p")["timestamp"]))
    rows = parsed.where(is_object(F.col("_p"))).select(
        ts.alias("event_time"), json_text_only(F.col("_p")["status"]).alias("status")
    ).where(F.col("event_time").isNotNull())
    if watermark is not None:
        rows = rows.withWatermark("event_time", watermark)
        return rows.groupBy(F.window("event_time", "1 minute").alias("_w"), "status").agg(
            F.count(F.lit(1)).alias("sessions")
        ).select(F.col("_w.start").alias("minute_start"), "status", "sessions")
    return rows.groupBy(utc_minute_start(F.col("event_time")).alias("minute_start"), "status").agg(
        F.count(F.lit(1)).alias("sessions")
    )


def latest_sessions(processed: DataFrame) -> DataFrame:
    """Each user's latest session in the processed topic: greatest event time, then offset.

    Messages without a text ``user_id`` or a UTC time text are left out. The state of the
    stream is one row for each user.
    """
    fields = ("session_id", "device_type", "country", "status")
    parsed = parse_messages(processed.select("msg_offset", "value"), ("user_id", "timestamp", *fields))
    text = lambda name: json_text_only(F.col("_parsed")[name])
    rows = parsed.where(is_object(F.col("_parsed"))).select(
        text("user_id").alias("user_id"), *[text(c).alias(c) for c in fields],
        utc_text_to_instant(text("timestamp")).alias("event_time"), "msg_offset",
    ).where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return greatest_per_key(rows, ["user_id"], ["event_time", "msg_offset"])


def country_status_counts(raw: DataFrame, geo: DataFrame, accept: Sequence[str] = HOME_MARKET) -> DataFrame:
    """Running sessions per (country, status) of valid raw messages, enriched on the fly."""
    looked = lookup_country(valid_sessions(raw.select(*TOPIC_SCHEMA.fieldNames())), None, prepared=geo)
    labelled = looked.withColumn("status", status_of(F.col("country"), accept))
    return labelled.groupBy("country", "status").agg(F.count(F.lit(1)).alias("sessions"))


def first_arrivals(raw: DataFrame, geo: DataFrame, accept: Sequence[str] = HOME_MARKET) -> tuple[DataFrame, DataFrame]:
    """Enriched valid raw messages split for de-duplication: per session id the row with
    the smallest offset so far (a streaming aggregate whose state holds one row per id),
    and the rows without a session id, which are all kept."""
    v = valid_sessions(raw.select(*TOPIC_SCHEMA.fieldNames()))
    enriched = enrich_sessions(v, None, accept, prepared=geo).select("msg_offset", *SESSION_COLUMNS)
    keyed = enriched.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in ["msg_offset", *SESSION_COLUMNS]]), F.col("msg_offset")).alias("_r")
    ).select("session_id", F.col("_r").alias("row"))
    no_id = enriched.where(F.col("session_id").isNull())
    return keyed, no_id


__all__ = [
    "ArchiveBatch", "ChangelogSink", "EnrichBatch", "IngestBatch", "RetriedBatch", "SchemaMismatch", "await_stream",
    "country_status_counts", "decode_enriched", "first_arrivals", "greatest_per_key", "latest_per_key", "latest_sessions", "minute_status_counts",
    "start_aggregate", "start_archive", "start_enrich", "start_ingest", "start_rollup",
]
