"""A coordinate lookup that changes over time, each version in force from its time on.

A message is resolved by the version in force when it was sent, whenever it is read. Streams
look for new versions at every micro-batch, so a new place needs no restart, and replayed
messages get the answer they got before.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sessionflow.operators.enrich import GEO_BROADCAST_MAX_KEYS, geo_keys, sized_broadcast

# ``since`` is in microseconds since 1970.
_VERSIONS = "version INT, since BIGINT, folder STRING"
_PLACES = "_g_lat DOUBLE, _g_lon DOUBLE, place_id BIGINT, g_country STRING, g_country_code STRING, _g_version INT"


class LookupVersions:
    """The versions of a lookup kept at ``path``, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _listed(self) -> list[Row]:
        try:
            return self.spark.read.schema(_VERSIONS).parquet(f"{self.path}/versions").orderBy("version").collect()
        except AnalysisException:  # none published yet
            return []

    def publish(self, geo: DataFrame, valid_from: str = "0001-01-01 00:00:00Z") -> int:
        """Add ``geo`` as the lookup for messages sent at ``valid_from`` (a time with its zone)
        or later; returns the version's number.

        Publish a version before messages of its time are read. It must begin after the
        latest one, as results of the past would change otherwise. One publisher at a time.
        """
        since = self.spark.range(1).select(F.unix_micros(F.lit(valid_from).cast("timestamp"))).first()[0]
        listed = self._listed()
        if listed and since <= listed[-1].since:
            raise ValueError(f"a version from {valid_from} on would change results of the one before")
        version, folder = len(listed) + 1, f"{self.path}/places/{uuid.uuid4().hex}"
        geo_keys(geo).withColumn("_g_version", F.lit(version)).write.parquet(folder)
        # Readers see the version only now that its places are complete.
        self.spark.createDataFrame([(version, since, folder)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.path}/versions")
        return version

    def match(self, sessions: DataFrame, max_keys: int = GEO_BROADCAST_MAX_KEYS) -> tuple[DataFrame, DataFrame]:
        """``sessions`` with the ``lookup_version`` of their ``msg_time`` (null before the first),
        and the prepared lookup of just the versions that they need."""
        listed = self._listed()
        in_force = [F.when(F.unix_micros("msg_time") >= v.since, F.lit(v.version)) for v in reversed(listed)]
        dated = sessions.withColumn("lookup_version", F.coalesce(*in_force, F.lit(None).cast("int")))
        needed = {r.lookup_version for r in dated.select("lookup_version").distinct().collect()}
        folders = [v.folder for v in listed if v.version in needed]
        places = self.spark.read.schema(_PLACES).parquet(*folders) if folders else self.spark.createDataFrame([], _PLACES)
        return dated, sized_broadcast(places, max_keys)
