"""What users do over time: moves between successive sessions, and days on which they return.

A user with a large share of all sessions is never one task: successive sessions are found
in parts split by range, and days are combined in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.times import utc_date
from sessionflow.operators.ordered import with_previous

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Distance of two points in degrees on a sphere of the Earth's radius."""
    half_lat, half_lon = F.radians(lat_2 - lat_1) / 2, F.radians(lon_2 - lon_1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def fast_moves(timed: DataFrame, max_kmh: float, min_km: float) -> DataFrame:
    """Successive sessions of one user farther apart than ``min_km`` and than ``max_kmh`` allows.

    ``timed`` has ``event_time``. Sessions without user, time or place on the globe are left
    out, and repeated rows count once. Sessions of one time are ordered by id, then place.
    """
    columns = ["user_id", "event_time", "session_id", "latitude", "longitude"]
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # false for NaN
    rows = timed.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull() & placed).select(*columns).distinct()
    moves = with_previous(rows, ["user_id"], columns[1:]).where(F.col("previous").isNotNull())
    km = great_circle_km(F.col("previous.latitude"), F.col("previous.longitude"), F.col("latitude"), F.col("longitude"))
    hours = (F.unix_micros("event_time") - F.unix_micros("previous.event_time")) / 3.6e9
    return moves.withColumn("distance_km", km).where((F.col("distance_km") > min_km) & (F.col("distance_km") > max_kmh * hours)).select(
        "user_id", F.col("previous.session_id").alias("previous_session_id"), "session_id",
        F.col("previous.event_time").alias("previous_time"), "event_time", "distance_km",
    )


def active_days(timed: DataFrame) -> DataFrame:
    """``user_id, days``: a bitmap of each user's days with sessions, 64 days since 1970 to a number (``word, bits``)."""
    day = F.unix_date(utc_date(F.col("event_time")))
    rows = timed.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select("user_id", day.alias("day"))
    word = F.floor(F.col("day") / 64).cast("int")
    words = rows.groupBy("user_id", word.alias("word")).agg(F.expr("bit_or(shiftleft(1L, pmod(day, 64)))").alias("bits"))
    return words.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("days"))


def retention(days: DataFrame) -> DataFrame:
    """Of the users first seen on a day (``cohort_day``), how many came back ``days_since`` days later.

    ``days`` come from ``active_days``. Days on which none of them came back have no row.
    """
    listed = """flatten(transform(days, x -> transform(
        filter(sequence(0, 63), i -> shiftrightunsigned(x.bits, i) & 1 = 1), i -> x.word * 64 + i)))"""
    seen = days.select(F.expr(listed).alias("seen"))
    seen = seen.select(F.col("seen")[0].alias("first"), F.explode("seen").alias("day"))
    counts = seen.groupBy("first", (F.col("day") - F.col("first")).alias("days_since")).agg(F.count("*").alias("users"))
    size = F.max(F.when(F.col("days_since") == 0, F.col("users"))).over(Window.partitionBy("first"))
    return counts.select(F.date_from_unix_date("first").alias("cohort_day"), "days_since", "users", (F.col("users") / size).alias("retention"))
