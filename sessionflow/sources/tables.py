"""Tables: reading the given tables, creating and appending archive tables safely.

Without a table format, a Parquet table is a directory. Appends from streams are made
replay-safe by writing each micro-batch into its own ``writer_id=/batch_id=`` partition
with dynamic partition overwrite: a replayed batch replaces exactly its own files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None, max_source_partitions: int = 64) -> DataFrame:
    """Round-robin a small input over the cluster's cores before per-message parsing.

    A topic dump in one unsplittable file scans as one task; parsing it there leaves the
    other cores idle. When the scan yields at most ``max_source_partitions`` partitions
    and fewer than half of ``min_partitions`` (default: the cluster's parallelism), the
    rows are spread over ``min_partitions``. Inputs with more splits, which is every
    input at scale, are returned as is and never pay for the shuffle.
    """
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan's own partitioning.
        return df
    if have > max_source_partitions or 2 * have >= want:
        return df
    return df.repartition(want)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory). Every
    executor must see it, so on a cluster a missing setting is an error. Only a local-mode
    session (one machine) without the setting gets a fresh scratch folder of its own.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d.rstrip("/")
    try:
        context = spark.sparkContext
    except Exception:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach") from None
    d = context.getCheckpointDir()
    if not d:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile

        context.setCheckpointDir(tempfile.mkdtemp(prefix="sessionflow-"))
        d = context.getCheckpointDir()
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns the folder."""
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/sessionflow/{job}-{uuid.uuid4().hex[:12]}"


def _schema_fits(table: StructType, batch: StructType) -> list[str]:
    """Problems that stop ``batch`` from being appended to a table of schema ``table``."""
    problems = []
    want = {f.name: f.dataType for f in table.fields}
    have = {f.name: f.dataType for f in batch.fields}
    for name in have:
        if name not in want:
            problems.append(f"column {name!r} is not in the table")
    for name, dtype in want.items():
        if name in have and have[name] != dtype:
            problems.append(f"column {name!r} is {have[name].simpleString()}, table has {dtype.simpleString()}")
    return problems


class SchemaMismatch(ValueError):
    """A batch whose columns do not fit the table it is written to."""


def ensure_table(spark: SparkSession, name: str, schema: str | StructType, location: str,
                 partition_by: tuple[str, ...] = ()) -> None:
    """Create the Parquet table ``name`` (and its namespace) at ``location`` if absent.

    An existing table is reused; its schema must match ``schema``.
    """
    if "." in name:
        namespace = name.rsplit(".", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
    ddl = schema if isinstance(schema, str) else schema.toDDL()
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet {parts} LOCATION '{location}'")
    existing = spark.table(name).schema
    wanted = StructType.fromDDL(ddl) if isinstance(schema, str) else schema
    problems = _schema_fits(existing, wanted)
    if problems:
        raise SchemaMismatch(f"table {name} exists with another schema: " + "; ".join(problems))


def add_table_columns(spark: SparkSession, name: str, added: StructType) -> None:
    """Give the catalog table ``name`` the columns of ``added`` that it lacks; they are null in
    the rows it holds. A column it has with another type is an error."""
    existing = spark.table(name).schema
    problems = _schema_fits(existing, StructType([f for f in added if f.name in existing.names]))
    if problems:
        raise SchemaMismatch(f"table {name} can't take the new columns: " + "; ".join(problems))
    new = StructType([f for f in added if f.name not in existing.names])
    if new.names:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new.toDDL()})")


def stream_id(spark: SparkSession) -> str:
    """The id of the stream whose micro-batch is being written, as its checkpoint holds it.

    It outlives restarts, and a new checkpoint has a new one, also at an old path.
    """
    found = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if not found:
        raise RuntimeError("not in a stream's micro-batch; name the writer")
    return found.replace("-", "")


class ReplaySafeAppend:
    """``foreachBatch`` writer that appends each micro-batch to a Parquet table once.

    Each batch goes to the partition ``writer_id=<id>/batch_id=<n>``, so replaying batch
    ``n`` after a crash replaces its own rows. By default the writer is the stream that the
    batch comes from (``stream_id``). A batch whose columns do not fit ``schema`` is refused.

    With ``table`` (a catalog table partitioned by ``writer_id, batch_id``, see
    ``ensure_table``) each batch is written by ``INSERT OVERWRITE`` of its one partition,
    which also registers the partition in the catalog; without it, the batch is written
    to ``path`` with dynamic partition overwrite.
    """

    def __init__(self, path: str, writer_id: str | None = None, schema: StructType | str | None = None,
                 partition_by: tuple[str, ...] = (), table: str | None = None):
        self.path = path
        self.writer_id = writer_id
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = tuple(partition_by)
        self.table = table

    def check(self, batch: DataFrame) -> None:
        if self.schema is None:
            return
        problems = _schema_fits(self.schema, batch.schema)
        missing = [f.name for f in self.schema.fields if f.name not in batch.columns]
        problems += [f"column {m!r} is missing" for m in missing]
        if problems:
            raise SchemaMismatch("batch does not fit the table: " + "; ".join(problems))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.check(batch)
        writer_id = self.writer_id or stream_id(batch.sparkSession)
        cols = [f.name for f in self.schema.fields] if self.schema is not None else batch.columns
        if self.table is not None and not self.partition_by:
            view = f"_batch_{writer_id}_{int(batch_id)}"
            batch.select(*cols).createOrReplaceTempView(view)
            try:
                listed = ", ".join(f"`{c}`" for c in cols)
                batch.sparkSession.sql(
                    f"INSERT OVERWRITE TABLE {self.table} "
                    f"PARTITION (writer_id = '{writer_id}', batch_id = {int(batch_id)}) "
                    f"SELECT {listed} FROM {view}"
                )
            finally:
                batch.sparkSession.catalog.dropTempView(view)
            return
        out = batch.select(*cols).withColumn("writer_id", F.lit(writer_id)).withColumn(
            "batch_id", F.lit(int(batch_id)).cast("bigint")
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by, "writer_id", "batch_id")
            .parquet(self.path)
        )


def read_appended(spark: SparkSession, path: str, columns: list[str] | None = None,
                  schema: str | None = None) -> DataFrame:
    """Read a table written by ``ReplaySafeAppend``; bookkeeping columns are dropped.

    A table no batch has written to yet reads as empty when its ``schema`` is given.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        df = spark.createDataFrame([], schema)
    if columns is not None:
        return df.select(*columns)
    return df.drop("writer_id", "batch_id")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a read of it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
