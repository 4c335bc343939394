"""One table by UTC day that streams append to, backfills replace days of, and compaction tidies.

Every row belongs to the batch that wrote it (``writer_id``, ``batch_id``), so a replayed batch
replaces its own rows. The table format is a setting: Parquet folders by default, else a
catalogued format whose tables Spark can overwrite by condition, such as Iceberg or Delta.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionflow.sources.tables import ReplaySafeAppend, stream_id, work_dir

FORMAT_SETTING = "spark.sessionflow.tableFormat"
_BATCH = "writer_id STRING, batch_id BIGINT"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def has_unfinished_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Whether the stream with this checkpoint stopped in the middle of a batch, which it will replay."""

    def last(log: str) -> int:
        files = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*")
        try:
            return files.load(f"{checkpoint}/{log}").agg(F.max(F.regexp_extract("path", "([0-9]+)$", 1).cast("long"))).first()[0]
        except AnalysisException:  # no batch yet
            return -1

    return last("offsets") != last("commits")


class DatedTable:
    """The table at ``location`` (a folder for Parquet, else a name in the catalog), partitioned by ``event_date``."""

    def __init__(self, spark: SparkSession, location: str, schema: str, fmt: str | None = None):
        self.spark, self.location = spark, location
        self.schema = StructType.fromDDL(schema)
        self.fmt = fmt or spark.conf.get(FORMAT_SETTING, "parquet")
        if self.fmt != "parquet":
            if "." in location:
                spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {location.rsplit('.', 1)[0]}")
            spark.sql(f"CREATE TABLE IF NOT EXISTS {location} ({schema}, {_BATCH}) USING {self.fmt} PARTITIONED BY (event_date)")

    def _stored(self) -> DataFrame:
        if self.fmt != "parquet":
            return self.spark.table(self.location)
        return self.spark.read.schema(StructType([*self.schema.fields, *StructType.fromDDL(_BATCH).fields])).parquet(self.location)

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.names)

    def append(self, batch: DataFrame, batch_id: int, writer_id: str | None = None) -> None:
        """Add a batch's rows once, however often it is replayed."""
        writer_id = writer_id or stream_id(batch.sparkSession)
        if self.fmt == "parquet":
            ReplaySafeAppend(self.location, writer_id, partition_by=("event_date",))(batch.select(*self.schema.names), batch_id)
        else:
            own = (F.col("writer_id") == writer_id) & (F.col("batch_id") == batch_id)
            self._owned(batch, writer_id, batch_id).writeTo(self.location).overwrite(own)

    def _owned(self, rows: DataFrame, writer_id: str, batch_id: int = 0) -> DataFrame:
        return rows.select(*self.schema.names, F.lit(writer_id).alias("writer_id"), F.lit(batch_id).cast("long").alias("batch_id"))

    def replace_days(self, rows: DataFrame, days: Sequence[str | None], writer_id: str = "backfill") -> None:
        """Replace all rows of the chosen days (``None``: rows without a day) by those of ``rows``; other days stay untouched.

        A day that ``rows`` lack ends empty. Stop streams into the table first, between two batches.
        """
        day = F.col("event_date")
        chosen = day.isin(*[F.lit(d).cast("date") for d in days if d is not None])
        chosen = F.coalesce(chosen, F.lit(None in days)) if days else F.lit(False)
        fresh = self._owned(rows.where(chosen), writer_id)
        if self.fmt != "parquet":
            fresh.writeTo(self.location).overwrite(chosen)
            return
        # All days are gathered in one pass, also as ``rows`` may come from the folders replaced here.
        staged = work_dir(self.spark, "days")
        fresh.write.partitionBy("event_date").parquet(staged)
        gathered = self.spark.read.schema(fresh.schema).parquet(staged)
        for d in days:
            (
                gathered.where(day.eqNullSafe(F.lit(d).cast("date"))).drop("event_date").write.mode("overwrite")
                .option("partitionOverwriteMode", "static").partitionBy("writer_id", "batch_id")
                .parquet(f"{self.location}/event_date={d or _NO_DAY}")
            )

    def compact(self, checkpoints: Sequence[str] = (), offset: str = "msg_offset") -> None:
        """Remove exact repeats and gather each day's rows, for the days written to since the last time.

        Rows that differ in nothing but ``offset`` are repeats; the smallest stays. ``checkpoints``
        of streams into the table are checked: a batch that is to be replayed must end first.
        """
        for checkpoint in checkpoints:
            if has_unfinished_batch(self.spark, checkpoint):
                raise ValueError(f"the stream at {checkpoint} has an unfinished batch; run it again before compacting")
        parts = self._stored().select("event_date", "writer_id").distinct().where("writer_id != 'compacted'")
        days = [r.event_date and r.event_date.isoformat() for r in parts.select("event_date").distinct().collect()]
        if days:
            values = [c for c in self.schema.names if c != offset]
            distinct = self.read().groupBy(*values).agg(F.min(offset).alias(offset))
            self.replace_days(distinct, days, "compacted")
