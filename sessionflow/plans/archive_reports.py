"""Jobs over the session archive: dashboard breakdowns, time series, distinct users,
load distribution, leaderboards, label audits and maintenance.

Each job takes ``(spark, data_dir)``, reads ``session_archive`` (and ``geo_points``
where it re-resolves places) from that folder, and returns a DataFrame. Only the columns
a job needs reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.functions.times import utc_date, utc_hour_start
from sessionflow.operators import analytics as A
from sessionflow.operators.enrich import HOME_MARKET, relabel, status_of
from sessionflow.operators.messages import ANALYTICS_SCHEMA, ARCHIVE_COLUMNS, analytics_rows
from sessionflow.sources.geo import read_geo
from sessionflow.sources.dated_table import DatedTable
from sessionflow.sources.tables import read_table, table_path, work_dir, write_table


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_archive")


def timed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.with_event_time(archive(spark, data_dir))


def breakdown_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, accepted and acceptance rate per stored country."""
    return A.breakdown(archive(spark, data_dir), ["country"])


def breakdown_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, accepted and acceptance rate per device spelling as stored."""
    return A.breakdown(archive(spark, data_dir), ["device_type"])


def breakdown_by_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, accepted and acceptance rate per (country, device) pair."""
    return A.breakdown(archive(spark, data_dir), ["country", "device_type"])


def breakdown_rollup_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country and device breakdown with per-country subtotals and a grand total."""
    return A.breakdown_rollup(archive(spark, data_dir), "country", "device_type")


def breakdown_cube_status_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts for every combination of status and device, as a cube."""
    return A.breakdown_cube(archive(spark, data_dir), "status", "device_type")


def timeseries_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and accepted sessions per UTC minute of event time."""
    return A.timeseries(timed_archive(spark, data_dir), "minute")


def timeseries_hourly_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and accepted sessions per UTC hour and country."""
    return A.timeseries(timed_archive(spark, data_dir), "hour", ["country"])


def timeseries_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and distinct users per UTC day and status."""
    return A.daily_status(timed_archive(spark, data_dir))


def sessions_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user profile: sessions, accepted, first/last seen, countries, devices."""
    return A.sessions_per_user(timed_archive(spark, data_dir))


def device_share_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's share of its country's sessions."""
    return A.share_within(archive(spark, data_dir), "country", "device_type")


def acceptance_rate_hourly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly acceptance rate and its change from the previous hour with traffic."""
    return A.hourly_rate_change(timed_archive(spark, data_dir))


def cumulative_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per UTC day with a running total."""
    return A.cumulative_daily(timed_archive(spark, data_dir))


def top_countries_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k busiest countries of each UTC day."""
    return A.top_countries_per_day(timed_archive(spark, data_dir), k)


def top_countries(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k countries with the most sessions."""
    return A.top_dimension(archive(spark, data_dir), "country", k)


def top_devices(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k device spellings with the most sessions."""
    return A.top_dimension(archive(spark, data_dir), "device_type", k)


def busiest_minutes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k UTC minutes with the most sessions."""
    return A.busiest_minutes(timed_archive(spark, data_dir), k)


def minute_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of sessions per minute and the exact maximum."""
    return A.minute_quantiles(timed_archive(spark, data_dir))


def minute_traffic_histogram(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    """Minutes per fixed-width bin of sessions per minute."""
    return A.minute_histogram(timed_archive(spark, data_dir), width)


def archive_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored labels that disagree with the home-market rule."""
    return A.label_audit(archive(spark, data_dir))


def distinct_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per country from mergeable HLL sketches."""
    return A.distinct_users_approx(archive(spark, data_dir), "country")


def distinct_users_exact_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users per country."""
    return A.distinct_users_exact(archive(spark, data_dir), "country")


def user_overlap_home_abroad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated users in accepted, rejected, both and only accepted sessions."""
    return A.user_overlap(archive(spark, data_dir))


def daily_distinct_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per day and country, and per country over the span."""
    return A.daily_users_rollup(timed_archive(spark, data_dir))


def daily_new_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: distinct users, first-time users and returning users."""
    return A.new_and_returning_users(timed_archive(spark, data_dir))


def unknown_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: sessions, sessions whose place the lookup did not know (country
    ``Unknown``) and their share, to watch the lookup's coverage over time."""
    timed = timed_archive(spark, data_dir).where(F.col("event_time").isNotNull())
    hourly = timed.groupBy(utc_hour_start(F.col("event_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("country") == F.lit("Unknown")).cast("bigint").alias("unknown"),
    )
    return hourly.withColumn("unknown_share", F.col("unknown") / F.col("sessions"))


def traffic_forecast(spark: SparkSession, data_dir: str, history_days: int | None = None) -> DataFrame:
    """Hourly sessions per status forecast for the day after the archive ends."""
    return A.hourly_forecast(timed_archive(spark, data_dir), history_days)


def classify_status(spark: SparkSession, data_dir: str, accept: Sequence[str] = HOME_MARKET) -> DataFrame:
    """Label every archived session from its stored country, ignoring the stored status."""
    a = archive(spark, data_dir)
    return a.select("session_id", "country", status_of(F.col("country"), accept).alias("status"))


def archive_dedup_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the archive as a catalog table and replace that table with its distinct
    rows; returns the table."""
    table = "session_archive_" + work_dir(spark, "archive").rsplit("-", 1)[-1]
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{table_path(data_dir, 'session_archive')}'")
    compact_table(spark, table)
    return spark.table(table).select(*ARCHIVE_COLUMNS)


def compact_table(spark: SparkSession, table: str) -> str:
    """Replace the catalog table ``table`` with its distinct rows (nulls equal nulls, NaN
    equal NaN); returns the name that the old table has from then on.

    Which stream and batch appended a row does not make it distinct. A table partitioned
    by ``writer_id, batch_id`` keeps that layout, its rows gathered under the writer
    ``compacted``, so that a stream can go on appending. Stop the stream first: rows it
    appends meanwhile stay in the old table. Nothing is deleted; dropping the old table
    and its files is up to their owner.
    """
    rows = spark.table(table)
    layout = [c for c in ("writer_id", "batch_id") if c in rows.columns]
    location = work_dir(spark, "compacted")
    run = location.rsplit("-", 1)[-1]
    fresh = rows.drop(*layout).distinct()
    if layout:
        fresh = fresh.withColumn("writer_id", F.lit("compacted")).withColumn("batch_id", F.lit(0).cast("bigint"))
    fresh.write.partitionBy(*layout).option("path", location).saveAsTable(f"{table}_compacted_{run}")
    old = f"{table}_before_{run}"
    spark.sql(f"ALTER TABLE {table} RENAME TO {old}")
    spark.sql(f"ALTER TABLE {table}_compacted_{run} RENAME TO {table}")
    return old


def relabel_archive(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Archived sessions re-resolved against the current geo lookup, written as a new table
    at ``target`` (by default in the shared folder); returns the table."""
    rows = relabel(archive(spark, data_dir).select(*ARCHIVE_COLUMNS), read_geo(spark, data_dir))
    return write_table(rows, target or work_dir(spark, "relabelled"))


# Default query of the ad-hoc SQL job: daily sessions, users and acceptance per country.
DEFAULT_SESSIONS_QUERY = """
SELECT event_date, country,
       count(*) AS sessions,
       count_if(status = 'accepted') AS accepted,
       count(DISTINCT user_id) AS users
FROM sessions
WHERE event_time IS NOT NULL
GROUP BY event_date, country
"""


def sessions_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_SESSIONS_QUERY,
                 view: str = "sessions") -> DataFrame:
    """Run ad-hoc Spark SQL over the archive, exposed as the temporary view ``sessions``
    with an added ``event_time TIMESTAMP`` (UTC instant of the timestamp text) and
    ``event_date DATE`` (its UTC date, independent of the session time zone)."""
    timed = timed_archive(spark, data_dir)
    timed.withColumn("event_date", utc_date(F.col("event_time"))).createOrReplaceTempView(view)
    return spark.sql(query)


# ---------------------------------------------------------------- analytics table backfill

DEFAULT_BACKFILL_DAYS = ("2026-03-05", "2026-03-06")


def load_analytics(rows: DataFrame, path: str) -> None:
    """Load archive rows into the analytics table at ``path``, the one that
    ``streaming.jobs.start_ingest`` feeds; loading again replaces the earlier load."""
    loaded = analytics_rows(rows.select(F.lit(None).cast("long").alias("msg_offset"), *ARCHIVE_COLUMNS))
    DatedTable(rows.sparkSession, path, ANALYTICS_SCHEMA).append(loaded, 0, "load")


def read_analytics(spark: SparkSession, path: str) -> DataFrame:
    """The analytics table; rows loaded from the archive have no ``msg_offset``."""
    return DatedTable(spark, path, ANALYTICS_SCHEMA).read()


def backfill_days(spark: SparkSession, rows: DataFrame, path: str, days: Sequence[str]) -> None:
    """Replace the chosen UTC days of the analytics table with one copy of each distinct
    source row of those days; a day without source rows ends empty. Other days' files are
    not touched.
    """
    fresh = analytics_rows(rows.select(*ARCHIVE_COLUMNS).distinct())
    DatedTable(spark, path, ANALYTICS_SCHEMA).replace_days(fresh.withColumn("msg_offset", F.lit(None).cast("long")), days)


def backfill_analytics_days(spark: SparkSession, data_dir: str,
                            days: Sequence[str] = DEFAULT_BACKFILL_DAYS) -> DataFrame:
    """Load the analytics table from the archive, then backfill the chosen days from the
    archive; returns the whole table."""
    path = work_dir(spark, "analytics") + "/sessions"
    rows = archive(spark, data_dir)
    load_analytics(rows, path)
    backfill_days(spark, rows, path, days)
    return read_analytics(spark, path).drop("msg_offset")
