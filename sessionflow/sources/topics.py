"""Topics: message logs with ``msg_offset``, ``msg_partition``, ``msg_time`` and ``value``.

By default a topic is a folder (or a single file) of Parquet with those four columns, the
shape of a topic dump. With ``fmt="kafka"`` the same functions read and write a Kafka
topic through Spark's Kafka connector (its jar must be on the classpath), mapping
``offset``, ``partition`` and ``timestamp`` to the topic columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

# Columns of a topic row.
TOPIC_SCHEMA = StructType([
    StructField("msg_offset", LongType()),
    StructField("msg_partition", IntegerType()),
    StructField("msg_time", TimestampType()),
    StructField("value", StringType()),
])


# Files read per micro-batch from a file topic, unless the caller sets another bound.
MAX_FILES_PER_TRIGGER = 1000


def _exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``. The file stream source needs a folder or a
    glob; a glob also lets it read a single-file topic dump."""
    p = path.rstrip("/")
    return p[:-1] + "[" + p[-1] + "]"


def read_topic(spark: SparkSession, path: str, stream: bool = False, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic as a batch or (``stream=True``) as an unbounded stream of new files.

    Streams start at the earliest message. ``options`` pass through to the reader, e.g.
    ``maxFilesPerTrigger`` for file topics or ``maxOffsetsPerTrigger`` for Kafka.
    """
    options = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream if stream else spark.read
        raw = (
            reader.format("kafka")
            .option("subscribe", path)
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
        return raw.select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").alias("msg_partition"),
            F.col("timestamp").alias("msg_time"),
            F.col("value").cast("string").alias("value"),
        )
    options.setdefault("recursiveFileLookup", "true")
    if stream:
        # A first run over a large backlog is cut into micro-batches of bounded size
        # instead of one batch holding the whole topic.
        options.setdefault("maxFilesPerTrigger", str(MAX_FILES_PER_TRIGGER))
        return spark.readStream.schema(TOPIC_SCHEMA).options(**options).format(fmt).load(_exact_glob(path))
    return spark.read.options(**options).format(fmt).load(path).select(*TOPIC_SCHEMA.fieldNames())


def to_topic_rows(df: DataFrame) -> DataFrame:
    """Keep only the topic columns (``value`` must already hold the message text)."""
    return df.select(*TOPIC_SCHEMA.fieldNames())


def write_topic(batch: DataFrame, path: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                batch_id: int | None = None, writer_id: str = "w") -> None:
    """Publish rows with a ``value`` column to a topic.

    File topics get one folder per (writer, batch) under ``path``, named without ``=`` so
    that stream readers see plain files rather than partitions; a replayed batch
    overwrites its own folder, so the topic receives each batch once. Kafka topics are
    at-least-once, as Kafka producers are.
    """
    if fmt == "kafka":
        (batch.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("topic", path).options(**(options or {})).save())
        return
    out = to_topic_rows(batch)
    if batch_id is None:
        out.write.mode("append").format(fmt).save(path)
        return
    out.write.mode("overwrite").format(fmt).save(f"{path.rstrip('/')}/{writer_id}-{int(batch_id):012d}")


def print_records(batch: DataFrame, emit: Callable[[str], None] = print) -> None:
    """Print every record of a batch as JSON, on the executor that processes it."""

    def run(rows: Iterator[Row]) -> None:
        for row in rows:
            emit(row.record)

    batch.select(F.to_json(F.struct("*")).alias("record")).foreachPartition(run)
