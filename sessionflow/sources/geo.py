"""The coordinate lookup (geo dimension).

A lookup has ``place_id``, ``country_code``, ``country``, ``lat`` and ``lon``. Normally it
is read from a table; ``default_geo`` builds the built-in lookup of 21 places, keyed by
coordinates with at most four decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionflow.sources.tables import read_table

# Built-in lookup: (lat, lon) -> (country, country_code).
DEFAULT_PLACES = [
    (39.0, 22.0, "Greece", "GR"),
    (43.0, 25.0, "Bulgaria", "BG"),
    (41.0, 20.0, "Albania", "AL"),
    (35.0, 33.0, "Cyprus", "CY"),
    (54.0, -2.0, "United Kingdom", "GB"),
    (38.0, -97.0, "United States", "US"),
    (51.0, 9.0, "Germany", "DE"),
    (46.0, 2.0, "France", "FR"),
    (42.8333, 12.8333, "Italy", "IT"),
    (44.0, 21.0, "Serbia", "RS"),
    (45.1667, 15.5, "Croatia", "HR"),
    (52.5, 5.75, "Netherlands", "NL"),
    (39.0, 35.0, "Turkey", "TR"),
    (40.0, -4.0, "Spain", "ES"),
    (52.0, 20.0, "Poland", "PL"),
    (39.5, -8.0, "Portugal", "PT"),
    (62.0, 15.0, "Sweden", "SE"),
    (49.75, 15.5, "Czech Republic", "CZ"),
    (56.0, 10.0, "Denmark", "DK"),
    (47.3333, 13.3333, "Austria", "AT"),
    (59.0, 26.0, "Estonia", "EE"),
]

GEO_SCHEMA = "place_id BIGINT, country_code STRING, country STRING, lat DOUBLE, lon DOUBLE"


def default_geo(spark: SparkSession) -> DataFrame:
    """The built-in lookup, ``place_id`` counting from 1 in the order above."""
    rows = [(i + 1, code, name, lat, lon) for i, (lat, lon, name, code) in enumerate(DEFAULT_PLACES)]
    return spark.createDataFrame(rows, GEO_SCHEMA)


def read_geo(spark: SparkSession, data_dir: str, name: str = "geo_points") -> DataFrame:
    """Read the lookup table ``name`` from ``data_dir``."""
    return read_table(spark, data_dir, name).select("place_id", "country_code", "country", "lat", "lon")
