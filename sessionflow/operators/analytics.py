"""Analytics over enriched sessions: breakdowns, time series, distinct users, load
distribution and leaderboards.

Every aggregate is a declarative ``groupBy``/``rollup``/``cube`` so Spark computes a
partial aggregate in each task before the shuffle: a hot key (one country holding half
the sessions, one user sending a tenth of them) is collapsed map-side and never lands in
one task whole. Windows run only over already aggregated rows (one per hour, day or
group), whose number is bounded by the time span or the number of groups, not by the
number of sessions. Leaderboards use ``orderBy(...).limit(k)``, which Spark executes as a
per-task top-k followed by a merge, not a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.functions.times import (
    utc_date,
    utc_hour_start,
    utc_minute_start,
    utc_text_to_instant,
)
from sessionflow.operators.enrich import HOME_MARKET, status_of

ACCEPTED = "accepted"


def with_event_time(sessions: DataFrame, src: str = "timestamp", dst: str = "event_time") -> DataFrame:
    """Add ``event_time``: the ``yyyy-MM-dd HH:mm:ss+0000`` text as a UTC instant (null
    for any other text)."""
    return sessions.withColumn(dst, utc_text_to_instant(F.col(src)))


def _accepted() -> Column:
    return F.count_if(F.col("status") == F.lit(ACCEPTED)).cast("bigint")


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("sessions"),
        _accepted().alias("accepted"),
    ]


def _rate(df: DataFrame) -> DataFrame:
    return df.withColumn("acceptance_rate", F.col("accepted") / F.col("sessions"))


def breakdown(sessions: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Sessions, accepted sessions and acceptance rate per value of ``dims`` (exact
    values, null its own group)."""
    return _rate(sessions.groupBy(*dims).agg(*_measures())).select(
        *dims, "sessions", "accepted", "acceptance_rate"
    )


def breakdown_rollup(sessions: DataFrame, outer: str, inner: str) -> DataFrame:
    """``breakdown`` over (outer, inner) with subtotals per ``outer`` and a grand total.

    ``level`` 0 is a pair, 1 an ``outer`` subtotal (``inner`` null), 2 the total; a null
    value inside a level is a real group, told apart by the level.
    """
    pairs = sessions.groupBy(outer, inner).agg(*_measures())
    agg = pairs.rollup(outer, inner).agg(F.sum("sessions").alias("sessions"), F.sum("accepted").alias("accepted"),
                                         F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return _rate(agg).select(level.alias("level"), outer, inner, "sessions", "accepted", "acceptance_rate")


def breakdown_cube(sessions: DataFrame, first: str, second: str) -> DataFrame:
    """Session counts for every combination of two dimensions: ``level`` 0 both, 1 only
    ``first``, 2 only ``second``, 3 the total."""
    pairs = sessions.groupBy(first, second).agg(F.count(F.lit(1)).alias("sessions"))
    agg = pairs.cube(first, second).agg(F.sum("sessions").alias("sessions"), F.grouping_id().alias("_gid"))
    return agg.select(F.col("_gid").cast("int").alias("level"), first, second, "sessions")


_GRAINS = {"minute": utc_minute_start, "hour": utc_hour_start}


def timeseries(sessions: DataFrame, grain: str, dims: Sequence[str] = (), time_col: str = "event_time") -> DataFrame:
    """Sessions, accepted and acceptance rate per UTC ``grain`` bucket (``minute`` or
    ``hour``) and ``dims``; rows without an event time are left out."""
    bucket = _GRAINS[grain](F.col(time_col)).alias(f"{grain}_start")
    timed = sessions.where(F.col(time_col).isNotNull())
    return _rate(timed.groupBy(bucket, *dims).agg(*_measures())).select(
        f"{grain}_start", *dims, "sessions", "accepted", "acceptance_rate"
    )


def daily_status(sessions: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Sessions and distinct non-null users per UTC day and status."""
    timed = sessions.where(F.col(time_col).isNotNull())
    return timed.groupBy(utc_date(F.col(time_col)).alias("event_date"), "status").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")
    )


def sessions_per_user(sessions: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per non-null user: sessions, accepted, first and last event time, distinct
    countries and devices. Sessions are first counted per user, country and device, so
    that the distinct counts see few rows of a busy user."""
    per_place = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id", "country", "device_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        _accepted().alias("accepted"),
        F.min(time_col).alias("first_seen"),
        F.max(time_col).alias("last_seen"),
    )
    return per_place.groupBy("user_id").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("accepted").alias("accepted"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("device_type").alias("devices"),
    )


def share_within(sessions: DataFrame, outer: str, inner: str) -> DataFrame:
    """Each ``inner`` value's share of its ``outer`` group's sessions."""
    pairs = sessions.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("sessions"))
    w = Window.partitionBy(outer)
    return (
        pairs.withColumn(f"{outer}_sessions", F.sum("sessions").over(w))
        .withColumn("share", F.col("sessions") / F.col(f"{outer}_sessions"))
        .select(outer, inner, "sessions", f"{outer}_sessions", "share")
    )


def hourly_rate_change(sessions: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Acceptance rate per UTC hour with the previous hour that had traffic and the
    change between them. The window runs over one row per hour."""
    hourly = (
        sessions.where(F.col(time_col).isNotNull())
        .groupBy(utc_hour_start(F.col(time_col)).alias("hour_start"))
        .agg(*_measures())
        .withColumn("rate", F.col("accepted") / F.col("sessions"))
    )
    w = Window.orderBy("hour_start")
    return (
        hourly.withColumn("prev_rate", F.lag("rate").over(w))
        .withColumn("change", F.col("rate") - F.col("prev_rate"))
        .select("hour_start", "sessions", "rate", "prev_rate", "change")
    )


def cumulative_daily(sessions: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Sessions per UTC day and the running total across days (one row per day)."""
    daily = (
        sessions.where(F.col(time_col).isNotNull())
        .groupBy(utc_date(F.col(time_col)).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    w = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_sessions", F.sum("sessions").over(w).cast("bigint"))


def top_per_group(counts: DataFrame, group: str, item: str, k: int, measure: str = "sessions") -> DataFrame:
    """The ``k`` items with the largest ``measure`` in each group, ties broken by item
    ascending; ``rank`` 1..k."""
    w = Window.partitionBy(group).orderBy(F.desc(measure), F.asc(item))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast("int").alias("rank"), item, measure)
    )


def top_countries_per_day(sessions: DataFrame, k: int = 3, time_col: str = "event_time") -> DataFrame:
    """The ``k`` busiest countries of each UTC day."""
    counts = (
        sessions.where(F.col(time_col).isNotNull() & F.col("country").isNotNull())
        .groupBy(utc_date(F.col(time_col)).alias("event_date"), "country")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return top_per_group(counts, "event_date", "country", k)


def top_values(counts: DataFrame, item: str, k: int, measure: str = "sessions",
               order: Sequence[Column] | None = None) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``item`` ascending;
    ``rank`` 1..k. Runs as a per-task top-k, then a merge of k rows per task."""
    order = list(order) if order is not None else [F.desc(measure), F.asc(item)]
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def top_dimension(sessions: DataFrame, dim: str, k: int) -> DataFrame:
    """The ``k`` values of ``dim`` with the most sessions (null not ranked)."""
    counts = sessions.where(F.col(dim).isNotNull()).groupBy(dim).agg(F.count(F.lit(1)).alias("sessions"))
    return top_values(counts, dim, k).select("rank", dim, "sessions")


def busiest_minutes(sessions: DataFrame, k: int = 10, time_col: str = "event_time") -> DataFrame:
    """The ``k`` UTC minutes with the most sessions, earlier minute first on ties."""
    counts = minute_counts(sessions, time_col)
    return top_values(counts, "minute_start", k).select("rank", "minute_start", "sessions")


def minute_counts(sessions: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Sessions per UTC minute holding at least one session."""
    return (
        sessions.where(F.col(time_col).isNotNull())
        .groupBy(utc_minute_start(F.col(time_col)).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def label_audit(sessions: DataFrame, accept: Sequence[str] = HOME_MARKET) -> DataFrame:
    """Stored (country, status) pairs whose status disagrees with the home-market rule,
    or is null, with their row counts."""
    expected = status_of(F.col("country"), accept)
    return (
        sessions.withColumn("expected", expected)
        .where(F.col("status").isNull() | (F.col("status") != F.col("expected")))
        .groupBy("country", "status", "expected")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def new_and_returning_users(sessions: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Per UTC day: distinct users, those seen for the first time that day, and those
    seen on an earlier day too.

    One aggregation per user collects the set of days it was seen (map-side combined,
    at most one entry per day of the span however much traffic the user sends); its
    smallest day is the first day. Exploding the sets and counting per day is the second
    and last shuffle; no join is needed.
    """
    per_user = (
        sessions.where(F.col("user_id").isNotNull() & F.col(time_col).isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(utc_date(F.col(time_col))).alias("days"))
    )
    days = per_user.select(F.array_min("days").alias("first_date"), F.explode("days").alias("event_date"))
    return days.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("event_date") == F.col("first_date")).cast("bigint").alias("new_users"),
        F.count_if(F.col("event_date") > F.col("first_date")).cast("bigint").alias("returning_users"),
    )


# ---------------------------------------------------------------- distinct users

# HyperLogLog precision: 2^14 registers, about 0.8% standard error.
HLL_LG_K = 14


def distinct_users_exact(sessions: DataFrame, dim: str) -> DataFrame:
    """Exact distinct non-null users and rows per value of ``dim``."""
    return sessions.groupBy(dim).agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("rows")
    )


def user_sketches(sessions: DataFrame, dims: Sequence[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """A mergeable HyperLogLog sketch of the non-null users per group (``sketch``)."""
    return sessions.groupBy(*dims).agg(F.hll_sketch_agg(F.col("user_id"), lg_k).alias("sketch"))


def distinct_users_approx(sessions: DataFrame, dim: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users and exact rows per value of ``dim``. The sketches merge
    across partial results, so the estimate needs no shuffle of user ids."""
    return sessions.groupBy(dim).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).alias("users"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_users_rollup(sessions: DataFrame, dim: str = "country", time_col: str = "event_time",
                       lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct users per (UTC day, ``dim``) and per ``dim`` over the whole
    span (``event_date`` null), the span row merging the daily sketches."""
    daily = user_sketches(
        sessions.where(F.col(time_col).isNotNull()).withColumn("event_date", utc_date(F.col(time_col))),
        ["event_date", dim],
        lg_k,
    )
    per_day = daily.select("event_date", dim, F.hll_sketch_estimate("sketch").alias("users"))
    span = daily.groupBy(dim).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users"))
    return per_day.unionByName(span.select(F.lit(None).cast("date").alias("event_date"), dim, "users"))


def user_overlap(sessions: DataFrame, a_status: str = "accepted", b_status: str = "rejected",
                 lg_nom_entries: int = 14) -> DataFrame:
    """Estimated users with an ``a_status`` session, a ``b_status`` session, both, and
    only the first, from two theta sketches (set operations on sketches)."""
    users = sessions.where(F.col("user_id").isNotNull())
    sk = users.agg(
        F.theta_sketch_agg(F.when(F.col("status") == a_status, F.col("user_id")), lg_nom_entries).alias("a"),
        F.theta_sketch_agg(F.when(F.col("status") == b_status, F.col("user_id")), lg_nom_entries).alias("b"),
    )
    est = F.theta_sketch_estimate
    return sk.select(
        est("a").alias("accepted_users"),
        est("b").alias("rejected_users"),
        est(F.theta_intersection("a", "b")).alias("both_users"),
        est(F.theta_difference("a", "b")).alias("only_accepted_users"),
    )


# ---------------------------------------------------------------- load distribution

def minute_quantiles(sessions: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000,
                     time_col: str = "event_time") -> DataFrame:
    """Quantiles of sessions per minute (rank error about 1/accuracy of the minutes)
    and the exact maximum."""
    counts = minute_counts(sessions, time_col)
    q = F.percentile_approx("sessions", list(probs), accuracy)
    agg = counts.agg(F.count(F.lit(1)).alias("minutes"), q.alias("_q"), F.max("sessions").alias("max_sessions"))
    names = ["p" + str(p).split(".")[1].ljust(2, "0")[:2] if p < 1 else "p100" for p in probs]
    return agg.select("minutes", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)],
                      "max_sessions")


def minute_histogram(sessions: DataFrame, width: int = 5, time_col: str = "event_time") -> DataFrame:
    """Minutes per fixed-width bin of sessions-per-minute."""
    counts = minute_counts(sessions, time_col)
    low = (F.col("sessions") - F.pmod(F.col("sessions"), F.lit(width))).cast("bigint")
    return (
        counts.groupBy(low.alias("bin_low"))
        .agg(F.count(F.lit(1)).alias("minutes"))
        .select("bin_low", (F.col("bin_low") + width).alias("bin_high"), "minutes")
    )


# ---------------------------------------------------------------- forecast

def hourly_forecast(sessions: DataFrame, history_days: int | None = None, time_col: str = "event_time") -> DataFrame:
    """Forecast sessions per hour and status for the day after the last archived day.

    Seasonal model by UTC hour of day: the forecast for hour h is the mean count of that
    hour over the last ``history_days`` days, by default all (an hour without sessions
    counts as 0; every status has all 24 hours), drawn towards the mean of all hours as
    far as the hours differ by chance, plus
    the least-squares daily trend of the status's totals spread evenly over the hours.
    ``low`` and ``high`` lie two standard deviations of the hour's history away. The
    sessions are aggregated once to (day, hour, status) counts; all later steps run on
    those few rows. The last day is one scalar read back to the Spark driver.
    """
    timed = sessions.where(F.col(time_col).isNotNull())
    hourly = (
        timed.groupBy(utc_hour_start(F.col(time_col)).alias("_hs"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("day", utc_date(F.col("_hs")))
        .withColumn("hour", (F.pmod(F.unix_seconds(F.col("_hs")), F.lit(86400)) / 3600).cast("int"))
    )
    span = hourly.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    if span is None or span["last"] is None:
        return hourly.sparkSession.createDataFrame(
            [], "hour_start TIMESTAMP, status STRING, forecast_sessions DOUBLE, low DOUBLE, high DOUBLE, "
                "history_days INT")
    n_days = (span["last"] - span["first"]).days + 1
    n_days = min(history_days or n_days, n_days)
    last = F.lit(span["last"])
    recent = hourly.where(F.col("day") > F.date_sub(last, n_days))
    every_hour = hourly.select("status").distinct().select("status", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    stats = recent.groupBy("status", "hour").agg(
        (F.sum("n") / n_days).alias("mean"),
        (F.sum(F.col("n") * F.col("n")) / n_days).alias("mean_sq"),
    )
    totals = recent.groupBy("status", "day").agg(F.sum("n").alias("total"))
    trend = totals.groupBy("status").agg(
        F.coalesce(F.regr_slope(F.col("total"), F.unix_date(F.col("day")).cast("double")), F.lit(0.0))
        .alias("daily_trend")
    )
    # How much of the hours' differences their own day-to-day noise doesn't explain.
    hours = Window.partitionBy("status")
    flat = F.avg("mean").over(hours)
    noise = F.avg(F.col("mean_sq") - F.col("mean") * F.col("mean")).over(hours) / n_days
    differences = F.var_samp("mean").over(hours)
    seasonal = F.when(differences > noise, 1 - noise / differences).otherwise(0.0)
    sd = F.sqrt(F.greatest(F.lit(0.0), F.col("mean_sq") - F.col("mean") * F.col("mean")))
    out = (
        every_hour.join(stats, [every_hour["status"].eqNullSafe(stats["status"]), every_hour["hour"] == stats["hour"]], "left")
        .select(every_hour["status"], every_hour["hour"], *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("mean", "mean_sq")])
        .join(trend.withColumnRenamed("status", "_s"), F.col("status").eqNullSafe(F.col("_s")), "left")
        .fillna(0.0, ["daily_trend"])
        .withColumn("expected", flat + seasonal * (F.col("mean") - flat))
        .withColumn("forecast", F.greatest(F.lit(0.0), F.col("expected") + F.col("daily_trend") / 24.0))
        .withColumn("sd", sd)
    )
    next_day = F.unix_date(F.date_add(last, 1)).cast("bigint") * 86400
    return out.select(
        F.timestamp_seconds(next_day + F.col("hour") * 3600).alias("hour_start"),
        "status",
        F.col("forecast").alias("forecast_sessions"),
        F.greatest(F.lit(0.0), F.col("forecast") - 2 * F.col("sd")).alias("low"),
        (F.col("forecast") + 2 * F.col("sd")).alias("high"),
        F.lit(n_days).cast("int").alias("history_days"),
    )
