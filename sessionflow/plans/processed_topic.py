"""Jobs over a dump of the processed topic (``enriched_messages``): archive rows,
merging into the archive, schema inference and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.json_fields import is_object, json_text_only, parse_object_map
from sessionflow.functions.times import utc_hour_start, utc_text_to_instant
from sessionflow.operators.archive_care import differing_sessions
from sessionflow.operators.enrich import lookup_country, status_of
from sessionflow.operators.messages import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, archive_rows, enriched_fields, parse_messages
from sessionflow.sources.geo import read_geo
from sessionflow.sources.tables import ensure_checkpoint_dir, read_table, spread, work_dir, write_table

_COLUMNS = ["msg_offset", "msg_partition", "msg_time", "value"]


def processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "enriched_messages").select(*_COLUMNS))


def archive_rows_from_messages(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Archive rows of every processed message that is a JSON object; the other messages
    are written to a new table at ``quarantine`` (by default in the shared folder)."""
    rows, bad = archive_rows(processed(spark, data_dir))
    write_table(bad, quarantine or work_dir(spark, "quarantine"))
    return rows.select("msg_offset", *ARCHIVE_COLUMNS)


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed messages that cannot become archive rows, with offset and reason."""
    _, bad = archive_rows(processed(spark, data_dir))
    return bad


def new_sessions(archive: DataFrame, rows: DataFrame) -> DataFrame:
    """Archive rows from ``rows`` (with ``msg_offset``) for sessions the archive lacks:
    per session id the row with the smallest offset; rows without a session id all.

    One aggregation does both: rows without an id get a unique second grouping key, so
    each is a group of its own. Partial aggregation keeps one row per id per task before
    the shuffle, so a hot id never reaches the anti join as many rows, and the topic is
    parsed once.
    """
    solo = F.when(F.col("session_id").isNull(), F.monotonically_increasing_id())
    first = rows.groupBy(F.col("session_id"), solo.alias("_solo")).agg(
        F.min_by(F.struct("msg_offset", *ARCHIVE_COLUMNS), F.col("msg_offset")).alias("_r")
    )
    held = archive.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    return first.join(held, "session_id", "left_anti").select("_r.*")


def archive_merge_new_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new archive table: the archive merged with processed sessions it does not hold yet."""
    path = work_dir(spark, "merged")
    write_table(read_table(spark, data_dir, "session_archive").select(*ARCHIVE_COLUMNS), path)
    merge_into_archive(spark, path, processed(spark, data_dir))
    return read_merged(spark, path).select(*ARCHIVE_COLUMNS)


def read_merged(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive with the ``msg_offset`` of the rows that merges added, else null."""
    return spark.read.schema(f"msg_offset BIGINT, {ARCHIVE_SCHEMA}").parquet(archive_path)


def merge_into_archive(spark: SparkSession, archive_path: str, messages: DataFrame) -> int:
    """Append to the Parquet archive at ``archive_path`` the processed sessions it does
    not hold yet. A second merge of the same messages adds nothing. Returns rows added.

    Messages without a session id are all added. The rows keep their ``msg_offset``, by
    which a later merge knows them.
    """
    ensure_checkpoint_dir(spark)
    archive = read_merged(spark, archive_path)
    rows, _ = archive_rows(messages)
    merged = archive.where("session_id IS NULL AND msg_offset IS NOT NULL").select(
        F.col("msg_offset").alias("_merged")).distinct()
    fresh = new_sessions(archive, rows)
    again = fresh["session_id"].isNull() & (fresh["msg_offset"] == merged["_merged"])
    fresh = fresh.join(merged, again, "left_anti").checkpoint(eager=True)
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(archive_path)
    return n


def infer_archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive table schema inferred from the processed messages.

    One row per top-level field of the messages that are JSON objects:

    * ``first_type``: its type in the first message (smallest offset) holding it, which
      is the type a table created from that message alone would fix;
    * ``data_type``: the type merged over every message (``schema_of_variant_agg``
      widens mixed numbers, mixed kinds become STRING);
    * ``in_first_message``: whether the very first message holds the field;
    * ``messages``, ``first_offset``, ``position`` (its place in the first message).

    ``timestamp`` is forced to STRING, JSON numbers with a fraction are DOUBLE and
    objects are STRUCT. Fields are exploded per message and merged with partial
    aggregation; only the first offset (one number) comes back to the Spark driver.
    """
    m = processed(spark, data_dir)
    parsed = m.select("msg_offset", parse_object_map(F.col("value")).alias("_m"))
    objects = parsed.where(F.col("_m").isNotNull())
    first = objects.agg(F.min("msg_offset")).first()[0]
    fields = objects.select("msg_offset", F.posexplode("_m").alias("position", "field", "_v"))
    merged = fields.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.min_by("position", "msg_offset").alias("position"),
        F.min_by(F.schema_of_variant("_v"), "msg_offset").alias("_first"),
        F.schema_of_variant_agg("_v").alias("_merged"),
    )
    return merged.select(
        "field",
        _spark_type(F.col("field"), F.col("_merged")).alias("data_type"),
        _spark_type(F.col("field"), F.col("_first")).alias("first_type"),
        (F.col("first_offset") == F.lit(first)).alias("in_first_message"),
        "messages", "first_offset", "position",
    )


def _spark_type(field, variant_type):
    """A variant type name as the archive column type."""
    t = F.regexp_replace(F.regexp_replace(variant_type, "OBJECT<", "STRUCT<"), r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE")
    return (
        F.when(field == "timestamp", F.lit("STRING"))
        .when(t.isin("VOID", "VARIANT"), F.lit("STRING"))
        .when(t.rlike("^DECIMAL"), F.lit("DOUBLE"))
        .otherwise(t)
    )


def enriched_topic_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed messages whose stored country, code or status disagrees with
    enriching their coordinates again."""
    rows = enriched_fields(processed(spark, data_dir)).where(F.col("_coords_ok"))
    looked = lookup_country(rows, read_geo(spark, data_dir))
    checked = looked.withColumn("expected_status", status_of(F.col("country"), ("Greece",)))
    differs = (
        ~F.col("stored_country").eqNullSafe(F.col("country"))
        | ~F.col("stored_country_code").eqNullSafe(F.col("country_code"))
        | ~F.col("stored_status").eqNullSafe(F.col("expected_status"))
    )
    return checked.where(differs).select(
        "msg_offset", "session_id",
        "stored_country", F.col("country").alias("expected_country"),
        "stored_country_code", F.col("country_code").alias("expected_country_code"),
        "stored_status", "expected_status",
    )


def processing_freshness(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC hour of processed-message time: messages whose event time is UTC text,
    and how far the processed message trails that event time in seconds (approximate
    p50 and p90, exact maximum), to watch the enrichment's end-to-end delay."""
    parsed = parse_messages(processed(spark, data_dir), ("timestamp",))
    rows = parsed.where(is_object(F.col("_parsed"))).select(
        "msg_time", utc_text_to_instant(json_text_only(F.col("_parsed")["timestamp"])).alias("event_time")
    ).where(F.col("event_time").isNotNull())
    lag = (F.unix_micros(F.col("msg_time")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000.0)
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    agg = rows.groupBy(utc_hour_start(F.col("msg_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("_q"), F.max(lag).alias("max_delay"))
    return agg.select("hour_start", "messages", F.col("_q")[0].alias("p50_delay"),
                      F.col("_q")[1].alias("p90_delay"), "max_delay")


def archive_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the processed topic that the archive lacks or holds with other values."""
    return differing_sessions(processed(spark, data_dir), read_table(spark, data_dir, "session_archive"))
