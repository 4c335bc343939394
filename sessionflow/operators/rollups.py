"""Daily rollups of sessions that add up: counts, and sketches of users and delays.

A rollup row stands for some sessions of one UTC day. Rows of one day, or of many, merge into
one without the sessions themselves, so a table of them answers any range of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.json_fields import is_object, json_text_only
from sessionflow.functions.times import utc_date, utc_text_to_instant
from sessionflow.operators.messages import parse_messages

# Distinct users are estimated with a standard error of 0.8 %, ranks of delays within 0.4 %.
USERS_LOG_SIZE = 14
DELAYS_SIZE = 800
ROLLUP_SCHEMA = "event_date DATE, sessions BIGINT, users BINARY, delays BINARY"


def timed_messages(processed: DataFrame) -> DataFrame:
    """``event_date, user_id, delay`` (seconds from event to message) of processed messages
    whose event time is UTC text; ids that aren't text are null."""
    parsed = parse_messages(processed.select("msg_time", "value"), ("user_id", "timestamp"))
    text = lambda name: json_text_only(F.col("_parsed")[name])
    rows = parsed.where(is_object(F.col("_parsed"))).select(
        "msg_time", text("user_id").alias("user_id"), utc_text_to_instant(text("timestamp")).alias("event_time"))
    delay = (F.unix_micros("msg_time") - F.unix_micros("event_time")) / 1e6
    return rows.where(F.col("event_time").isNotNull()).select(utc_date(F.col("event_time")).alias("event_date"), "user_id", delay.alias("delay"))


def daily_rollup(rows: DataFrame) -> DataFrame:
    """One rollup row (``ROLLUP_SCHEMA``) for each day of ``timed_messages``."""
    return rows.groupBy("event_date").agg(
        F.count("*").alias("sessions"), F.hll_sketch_agg("user_id", F.lit(USERS_LOG_SIZE)).alias("users"),
        F.kll_sketch_agg_double("delay", F.lit(DELAYS_SIZE)).alias("delays"),
    )


def summarize_spans(rollup: DataFrame, spans: Sequence[int] = (1, 7)) -> DataFrame:
    """For each day of a rollup and each length of ``spans``: sessions, distinct users and
    delays over that many days up to it.

    The median and 99 % quantile of delays are delays that occurred. Only rollup rows are read.
    """
    ends = rollup.select(F.col("event_date").alias("end_date")).distinct()
    each = rollup.withColumn("days", F.explode(F.array(*[F.lit(n) for n in spans])))
    each = each.withColumn("end_date", F.explode(F.expr("transform(sequence(0, days - 1), i -> date_add(event_date, i))")))
    merged = each.join(ends, "end_date").groupBy("end_date", "days").agg(
        F.sum("sessions").alias("sessions"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        F.kll_merge_agg_double("delays", F.lit(DELAYS_SIZE)).alias("delays"),
    )
    quantile = lambda share: F.kll_sketch_get_quantile_double("delays", F.lit(share))
    return merged.select("end_date", "days", "sessions", "users", quantile(0.5).alias("delay_p50"), quantile(0.99).alias("delay_p99"))
