"""Coordinate-to-country lookup, status labels and the enrichment of sessions.

The geo lookup is a small dimension keyed by (lat, lon). It is joined to sessions with a
broadcast hash join when its size is within a checked bound, so the large side never
shuffles, and a plain (shuffled) left join beyond the bound. A key held by several places
resolves to the smallest ``place_id``, so the join never multiplies session rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.coordinates import join_key, quantize
from sessionflow.functions.times import epoch_to_utc_text
from sessionflow.operators.messages import SESSION_COLUMNS

# The home market: a country whose name contains one of these is accepted.
HOME_MARKET = ("Greece",)

# Country and code given to coordinates that miss the lookup.
UNKNOWN = "Unknown"

# Broadcast the lookup only up to this many distinct keys; beyond it, shuffle-join.
GEO_BROADCAST_MAX_KEYS = 200_000


def geo_keys(geo: DataFrame) -> DataFrame:
    """One row per (lat, lon) key of the lookup: ``_g_lat``, ``_g_lon``, ``place_id``,
    ``g_country``, ``g_country_code``, the smallest place_id winning. -0.0 is folded into
    0.0; rows with a null or NaN coordinate are ignored."""
    keyed = geo.select(
        join_key(F.col("lat")).alias("_g_lat"),
        join_key(F.col("lon")).alias("_g_lon"),
        F.struct(
            F.col("place_id").alias("place_id"),
            F.col("country").alias("g_country"),
            F.col("country_code").alias("g_country_code"),
        ).alias("_p"),
    ).where(F.col("_g_lat").isNotNull() & F.col("_g_lon").isNotNull())
    best = keyed.groupBy("_g_lat", "_g_lon").agg(F.min_by("_p", F.col("_p.place_id")).alias("_p"))
    return best.select("_g_lat", "_g_lon", "_p.*")


def sized_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(small)`` when it has at most ``max_rows`` rows, else ``small`` as is.

    Counting a dimension is one cheap job; it keeps a lookup that grew past what fits in
    executor memory from being broadcast.
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_country(sessions: DataFrame, geo: DataFrame, lat: str = "latitude", lon: str = "longitude",
                   geo_max_keys: int = GEO_BROADCAST_MAX_KEYS, prepared: DataFrame | None = None) -> DataFrame:
    """Add ``place_id``, ``country`` and ``country_code`` by exact match of the
    four-decimal keys of (lat, lon) against the lookup; ``Unknown`` on a miss.

    Row count is preserved: keys are unique on the lookup side. Pass ``prepared`` (the
    output of ``prepare_geo``) to reuse one sized lookup across several joins. A lookup of
    several versions (``LookupVersions.match``) is also matched on ``lookup_version``.
    """
    g = prepared if prepared is not None else prepare_geo(geo, geo_max_keys)
    keyed = sessions.withColumn("_k_lat", join_key(quantize(F.col(lat)))).withColumn(
        "_k_lon", join_key(quantize(F.col(lon)))
    )
    cond = (F.col("_k_lat") == F.col("_g_lat")) & (F.col("_k_lon") == F.col("_g_lon"))
    if "_g_version" in g.columns:
        cond = cond & (F.col("lookup_version") == F.col("_g_version"))
    joined = keyed.join(g, cond, "left")
    return joined.select(
        *[c for c in sessions.columns if c not in ("place_id", "country", "country_code")],
        F.col("place_id"),
        F.coalesce(F.col("g_country"), F.lit(UNKNOWN)).alias("country"),
        F.coalesce(F.col("g_country_code"), F.lit(UNKNOWN)).alias("country_code"),
    )


def prepare_geo(geo: DataFrame, max_keys: int = GEO_BROADCAST_MAX_KEYS) -> DataFrame:
    """Unique lookup keys, broadcast when their number is within ``max_keys``."""
    return sized_broadcast(geo_keys(geo), max_keys)


def status_of(country: Column, accept: Sequence[str] = HOME_MARKET) -> Column:
    """``accepted`` when ``country`` contains any of ``accept`` (case-sensitive substring),
    else ``rejected``; a null country is rejected."""
    hit = F.lit(False)
    for name in accept:
        hit = hit | F.coalesce(country.contains(F.lit(name)), F.lit(False))
    return F.when(hit, F.lit("accepted")).otherwise(F.lit("rejected"))


def classify_status(df: DataFrame, accept: Sequence[str] = HOME_MARKET) -> DataFrame:
    """Set ``status`` from ``country``; drops no rows."""
    return df.withColumn("status", status_of(F.col("country"), accept))


def format_event_time(df: DataFrame, src: str = "timestamp", dst: str = "timestamp") -> DataFrame:
    """Replace epoch seconds in ``src`` with UTC text ``yyyy-MM-dd HH:mm:ss+0000`` in ``dst``."""
    return df.withColumn(dst, epoch_to_utc_text(F.col(src).cast("double")))


def enrich_sessions(valid: DataFrame, geo: DataFrame, accept: Sequence[str] = HOME_MARKET,
                    prepared: DataFrame | None = None, keep: Sequence[str] = ("msg_offset",)) -> DataFrame:
    """Enrich decoded, valid sessions: the six session fields, then ``country``,
    ``country_code`` and ``status``, with ``timestamp`` as UTC text.

    One row in, one row out. Columns named in ``keep`` (when present) lead the output.
    """
    looked = lookup_country(valid, geo, prepared=prepared)
    out = format_event_time(classify_status(looked, accept))
    lead = [c for c in keep if c in valid.columns]
    rest = [c for c in out.columns if c not in lead and c not in SESSION_COLUMNS and c != "place_id"]
    return out.select(*lead, *SESSION_COLUMNS, *rest)


def relabel(sessions: DataFrame, geo: DataFrame, accept: Sequence[str] = HOME_MARKET) -> DataFrame:
    """Re-resolve ``country``, ``country_code`` and ``status`` of stored sessions from
    their coordinates against the current lookup; everything else is copied."""
    base = sessions.drop("country", "country_code", "status")
    looked = lookup_country(base, geo)
    return classify_status(looked, accept).select(*sessions.columns)
