"""Jobs over a dump of the raw session topic (``session_messages``): decoding,
validation, quarantine, enrichment in batch, and data-quality reports.

The raw topic is the largest input. Every job parses each message once, keeps only the
columns it needs, and is narrow up to its (partially pre-aggregated) grouping.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionflow.functions.coordinates import join_key, quantize
from sessionflow.functions.json_fields import is_object, json_text, json_text_only
from sessionflow.functions.times import epoch_to_instant, epoch_to_utc_text, utc_date
from sessionflow.operators import analytics as A
from sessionflow.operators.enrich import enrich_sessions, geo_keys, lookup_country, prepare_geo, sized_broadcast
from sessionflow.operators.messages import (
    SESSION_COLUMNS,
    decode_sessions,
    encode_sessions,
    extra_fields,
    field_inventory,
    message_verdicts,
    parse_messages,
    preserve_extra_fields,
    valid_sessions,
)
from sessionflow.operators.repair import repair_messages
from sessionflow.sources.geo import read_geo
from sessionflow.sources.tables import read_appended, read_table, spread, work_dir, write_table
from sessionflow.sources.topics import write_topic

_COLUMNS = ["msg_offset", "msg_partition", "msg_time", "value"]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "session_messages").select(*_COLUMNS))


def decode_session_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns of every raw message, with a ``corrupt`` flag for non-objects."""
    d = decode_sessions(messages(spark, data_dir))
    return d.select("msg_offset", "session_id", "user_id", "device_type", "latitude", "longitude",
                    "timestamp", "corrupt")


def validate_session_messages(spark: SparkSession, data_dir: str, on_error: str = "quarantine",
                              quarantine: str | None = None) -> DataFrame:
    """Validity verdict and first rejection reason of every raw message.

    Invalid messages are written with value and reason to a new table at ``quarantine`` (by
    default in the shared folder). With ``on_error="fail"`` the first of them, by offset,
    raises a ``ValueError`` instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    checked = message_verdicts(messages(spark, data_dir))
    bad = checked.where(~F.col("valid")).drop("valid")
    if on_error == "quarantine":
        write_table(bad, quarantine or work_dir(spark, "quarantine"))
    else:
        for first in bad.orderBy("msg_offset").limit(1).collect():
            raise ValueError(f"invalid session message at offset {first.msg_offset}: {first.reason}")
    return checked.select("msg_offset", "valid", "reason")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw messages per rejection reason, with counts and offset range."""
    bad = message_verdicts(messages(spark, data_dir)).where(F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("msg_offset").alias("distinct_offsets"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the enrichment: every raw message it cannot enrich, with its
    offset, partition, time, text and first rejection reason."""
    bad = message_verdicts(messages(spark, data_dir)).where(F.col("reason").isNotNull())
    return bad.select("msg_offset", "msg_partition", "msg_time", "value", "reason")


def repair_quarantined_messages(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Rejected raw messages whose coordinates or time are only wrongly encoded, put right.

    The repaired messages are published to the topic ``folder/repaired`` under their old
    offsets, for the enrichment to read beside the raw topic. Those already there are not
    published again. The others are written to ``folder/quarantine-<run>`` with their reason.
    """
    folder, run = folder or work_dir(spark, "repair"), uuid.uuid4().hex[:12]
    raw = messages(spark, data_dir)
    repaired = write_table(repair_messages(raw), f"{folder}/found-{run}")
    message = ["msg_partition", "msg_offset"]
    published = read_appended(spark, f"{folder}/repaired", message, "msg_partition INT, msg_offset BIGINT")
    new = repaired.drop("value").withColumnRenamed("fixed", "value").dropDuplicates(message).join(published, message, "left_anti")
    write_topic(new, f"{folder}/repaired")
    bad = message_verdicts(raw).where(~F.col("valid")).drop("valid")
    write_table(bad.join(repaired.select(*message).distinct(), message, "left_anti"), f"{folder}/quarantine-{run}")
    return repaired.select("msg_offset", "session_id", "latitude", "longitude", "timestamp", "repaired")


# Characters stripped when comparing device spellings: ASCII white space and no-break space.
_DEVICE_SPACE = "^[\\s\\u00a0]+|[\\s\\u00a0]+$"


def device_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device spellings on the raw topic grouped by their normalised form (outer white
    space and no-break spaces trimmed, case folded): each spelling with its messages and
    the share of its normalised device, to see which producers send dirty values."""
    d = decode_sessions(messages(spark, data_dir)).where(~F.col("corrupt") & F.col("device_type").isNotNull())
    norm = F.lower(F.regexp_replace(F.col("device_type"), _DEVICE_SPACE, ""))
    counts = d.groupBy(norm.alias("device"), F.col("device_type").alias("spelling")).agg(
        F.count(F.lit(1)).alias("messages"))
    return _spelling_share(counts)


def _spelling_share(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("device")
    return counts.select(
        "device", "spelling", "messages",
        (F.col("messages") / F.sum("messages").over(w)).alias("share"),
    )


def quantize_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-decimal lookup keys of every message with numeric coordinates."""
    d = decode_sessions(messages(spark, data_dir)).where(F.col("_lat_ok") & F.col("_lon_ok"))
    return d.select(
        "msg_offset", "latitude", "longitude",
        quantize(F.col("latitude")).alias("lat_key"), quantize(F.col("longitude")).alias("lon_key"),
    )


def lookup_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country of each valid message by exact key match, Unknown on a miss."""
    v = valid_sessions(messages(spark, data_dir))
    looked = lookup_country(v, read_geo(spark, data_dir))
    return looked.select("msg_offset", "latitude", "longitude", "place_id", "country", "country_code")


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC text of the epoch-second event time of each valid message."""
    v = valid_sessions(messages(spark, data_dir))
    return v.select(
        "msg_offset", F.col("timestamp").alias("epoch_seconds"),
        epoch_to_utc_text(F.col("timestamp")).alias("timestamp"),
    )


def preserve_extra_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared fields of each valid message as JSON texts."""
    v = valid_sessions(extra_fields(messages(spark, data_dir)))
    return preserve_extra_fields(v).select("msg_offset", "extras")


def enrich_sessions_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched sessions of every valid message of a raw topic dump."""
    v = valid_sessions(messages(spark, data_dir))
    return enrich_sessions(v, read_geo(spark, data_dir)).select("msg_offset", *SESSION_COLUMNS)


def encode_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed-topic JSON messages of every valid message, extras carried along."""
    v = valid_sessions(extra_fields(messages(spark, data_dir)))
    enriched = enrich_sessions(v, read_geo(spark, data_dir))
    return encode_sessions(enriched).select("msg_offset", "value")


def _lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    v = valid_sessions(messages(spark, data_dir))
    ev = epoch_to_instant(F.col("timestamp"))
    lag = (F.unix_micros(F.col("msg_time")) - F.unix_micros(F.col("event_time"))) / F.lit(1_000_000.0)
    return v.withColumn("event_time", ev).withColumn("lag_seconds", lag)


def late_message_report(spark: SparkSession, data_dir: str, threshold_seconds: float = 3600) -> DataFrame:
    """Valid messages whose event time trails the message time by more than the threshold."""
    return _lagged(spark, data_dir).where(F.col("lag_seconds") > F.lit(float(threshold_seconds))).select(
        "msg_offset", "msg_time", "event_time", "lag_seconds"
    )


def event_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of message time: valid rows and approximate lag quantiles."""
    lagged = _lagged(spark, data_dir)
    q = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], accuracy)
    agg = lagged.groupBy(utc_date(F.col("msg_time")).alias("msg_date")).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q"), F.max("lag_seconds").alias("max_lag")
    )
    return agg.select("msg_date", "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
                      "max_lag")


def unmatched_coordinates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinate keys of valid messages that miss the lookup, most frequent first."""
    v = valid_sessions(messages(spark, data_dir)).select(
        "session_id",
        join_key(quantize(F.col("latitude"))).alias("_k_lat"),
        join_key(quantize(F.col("longitude"))).alias("_k_lon"),
        F.when(F.isnan(quantize(F.col("latitude"))), F.lit(float("nan")))
        .otherwise(join_key(quantize(F.col("latitude")))).alias("lat_key"),
        F.when(F.isnan(quantize(F.col("longitude"))), F.lit(float("nan")))
        .otherwise(join_key(quantize(F.col("longitude")))).alias("lon_key"),
    )
    g = sized_broadcast(geo_keys(read_geo(spark, data_dir)).select("_g_lat", "_g_lon"), 200_000)
    cond = (F.col("_k_lat") == F.col("_g_lat")) & (F.col("_k_lon") == F.col("_g_lon"))
    misses = v.join(g, cond, "left_anti")
    return misses.groupBy("lat_key", "lon_key").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("session_id").alias("sessions")
    )


def extra_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undeclared top-level fields: messages holding each, and their JSON kinds."""
    inv = field_inventory(messages(spark, data_dir))
    return inv.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"), F.sort_array(F.collect_set("kind")).alias("types")
    )


def _ids(spark: SparkSession, data_dir: str, fields=("session_id", "user_id")) -> DataFrame:
    parsed = parse_messages(messages(spark, data_dir), fields).withColumnRenamed("_parsed", "_p")
    return parsed.where(is_object(F.col("_p")))


def duplicate_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids that arrive on two or more raw messages, with where they occur.

    Values are compared by their SHA-256 digest, so the shuffle carries 64 characters per
    row instead of the whole message text.
    """
    rows = _ids(spark, data_dir, ("session_id",)).select(
        json_text_only(F.col("_p")["session_id"]).alias("session_id"),
        "msg_offset",
        F.sha2(F.col("value"), 256).alias("_digest"),
    ).where(F.col("session_id").isNotNull())
    return (
        rows.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("msg_offset").alias("offsets"),
            F.count_distinct("_digest").alias("distinct_values"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        .where(F.col("messages") >= 2)
    )


def top_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most raw messages (ids as text, numbers as decimal text)."""
    rows = _ids(spark, data_dir).select(
        json_text(F.col("_p")["user_id"]).alias("user_id"),
        json_text(F.col("_p")["session_id"]).alias("session_id"),
    ).where(F.col("user_id").isNotNull())
    top = A.top_values(rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("messages")), "user_id", k, "messages")
    # Only the sessions of the k leaders are told apart.
    sessions = rows.join(F.broadcast(top.select("user_id")), "user_id", "left_semi").groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"))
    return top.join(sessions, "user_id").select("rank", "user_id", "messages", "sessions")


def geo_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup keys held by two or more places, which would multiply enriched rows."""
    g = read_geo(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    keyed = g.select(
        F.when(F.col("lat") == 0, F.lit(0.0)).otherwise(F.col("lat")).alias("lat"),
        F.when(F.col("lon") == 0, F.lit(0.0)).otherwise(F.col("lon")).alias("lon"),
        "place_id", "country", "country_code",
    )
    agg = keyed.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sort_array(F.collect_list("place_id")).alias("place_ids"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("country_code").alias("_codes"),
    )
    return agg.where(F.col("rows") >= 2).select(
        "lat", "lon", "rows", "place_ids", "countries",
        ((F.col("countries") > 1) | (F.col("_codes") > 1)).alias("conflict"),
    )


__all__ = [
    "decode_session_messages", "duplicate_session_report", "encode_sessions_job", "enrich_sessions_batch",
    "event_lag_quantiles", "extra_field_inventory", "format_event_time", "geo_key_duplicates",
    "late_message_report", "lookup_country_job", "preserve_extra_fields_job", "quantize_coordinates",
    "quarantine_summary", "repair_quarantined_messages", "top_users", "unmatched_coordinates_report", "validate_session_messages",
    "prepare_geo",
]
