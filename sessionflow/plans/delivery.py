"""Jobs over the producer's delivery reports for the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.times import utc_minute_start
from sessionflow.operators.messages import validate_sessions
from sessionflow.sources.tables import read_table, spread


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_reports")


def delivery_success_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acknowledged and failed deliveries per UTC minute of the callback."""
    r = reports(spark, data_dir)
    agg = r.groupBy(utc_minute_start(F.col("reported_at")).alias("minute_start")).agg(
        F.count_if(F.col("error").isNull()).cast("bigint").alias("delivered"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("failed"),
    )
    return agg.withColumn("success_rate", F.col("delivered") / (F.col("delivered") + F.col("failed")))


def delivery_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed deliveries per (error text, producer), with first and last occurrence."""
    r = reports(spark, data_dir).where(F.col("error").isNotNull())
    return r.groupBy("error", "producer_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("last_at"),
    )


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages on the topic without a delivered report (``no_report``) and delivered
    offsets missing from the topic (``missing_message``).

    Both sides are first reduced to one row per offset (partial aggregation), then
    matched with one full outer join on the offset.
    """
    delivered = (
        reports(spark, data_dir)
        .where(F.col("error").isNull() & F.col("msg_offset").isNotNull())
        .groupBy("msg_offset")
        .agg(F.min("reported_at").alias("reported_at"))
    )
    on_topic = (
        read_table(spark, data_dir, "session_messages")
        .select("msg_offset", "msg_time")
        .where(F.col("msg_offset").isNotNull())
        .groupBy("msg_offset")
        .agg(F.min("msg_time").alias("msg_time"))
    )
    both = on_topic.alias("t").join(delivered.alias("d"), "msg_offset", "full_outer")
    issue = F.when(F.col("reported_at").isNull(), F.lit("no_report")).when(
        F.col("msg_time").isNull(), F.lit("missing_message"))
    out = both.withColumn("issue", issue).where(F.col("issue").isNotNull())
    return out.select(
        "msg_offset", "issue",
        F.when(F.col("issue") == "no_report", F.col("msg_time")).alias("msg_time"),
        F.when(F.col("issue") == "missing_message", F.col("reported_at")).alias("reported_at"),
    )


def producer_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per producer instance: delivery reports, failures, failure rate and the time span
    its reports cover, to spot a failing producer."""
    r = reports(spark, data_dir)
    agg = r.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("error").isNotNull()).cast("bigint").alias("failures"),
        F.min("reported_at").alias("first_at"),
        F.max("reported_at").alias("last_at"),
    )
    return agg.withColumn("failure_rate", F.col("failures") / F.col("reports"))


def quarantine_by_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw messages per producer instance and rejection reason, the producer
    taken from the delivered report of the message's offset (null when no delivered
    report names it), to find which producers send what is wrong.

    Reports are reduced to one producer per offset before the join (the smallest
    producer id when several delivered reports share an offset), so the join never
    multiplies messages; only the rejected messages, a small share, meet the reports.
    """
    messages = spread(read_table(spark, data_dir, "session_messages").select(
        "msg_offset", "msg_partition", "msg_time", "value"))
    bad = validate_sessions(messages).where(F.col("reason").isNotNull()).select("msg_offset", "reason")
    producers = (
        reports(spark, data_dir)
        .where(F.col("error").isNull() & F.col("msg_offset").isNotNull())
        .groupBy("msg_offset")
        .agg(F.min("producer_id").alias("producer_id"))
    )
    return bad.join(producers, "msg_offset", "left").groupBy("producer_id", "reason").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("msg_offset").alias("distinct_offsets")
    )
