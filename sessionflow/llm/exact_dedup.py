"""Exact deduplication against an index of known texts.

The index maps the SHA-256 digest of each known text to the row that stands for it. It is
split by digest into buckets, and each bucket is a minimal perfect hash: every known
digest has a slot of its own, and no slot is empty. A slot holds the full digest, so a
lookup of an unknown text, which also leads to some slot, is told apart by comparing all
its bytes. The index is a DataFrame and can be kept as a table for later deliveries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.texts import mix
from sessionflow.sources.tables import read_table, work_dir

BUCKET_DIGESTS = 100_000
TASK_ROWS = 50_000

INDEX = "bucket int, buckets int, n_rows long, levels array<int>, taken binary, digests binary, keepers binary"
KEEPER = np.dtype([("id", "<i8"), ("has_id", "<i8"), ("row", "<i8"), ("size", "<i8")])


def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    factors = mix(np.arange(4 * level + 1, 4 * level + 5, dtype=np.uint64)) | np.uint64(1)
    return (mix((digests * factors).sum(axis=1, dtype=np.uint64)) % np.uint64(size)).astype(np.int64)


def build_slots(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct digests (rows of four 64-bit words).

    Each level deals the digests left over to twice as many places; those alone in their
    place stay there. Returns the levels' sizes, which places are taken, and each digest's
    slot: the number of taken places before its own.
    """
    levels: list[int] = []
    taken: list[np.ndarray] = []
    at, left = np.zeros(len(digests), np.int64), np.arange(len(digests))
    while len(left):
        places = _places(digests[left], len(levels), 2 * len(left))
        alone = np.bincount(places, minlength=2 * len(left)) == 1
        stays = alone[places]
        at[left[stays]] = sum(levels) + places[stays]
        levels.append(2 * len(left))
        taken.append(alone)
        left = left[~stays]
    all_taken = np.concatenate(taken) if taken else np.zeros(0, bool)
    return levels, all_taken, (np.cumsum(all_taken) - 1)[at] if len(at) else at


def find_slots(digests: np.ndarray, levels: list[int], taken: np.ndarray) -> np.ndarray:
    """The slot each digest leads to, -1 for none. Known digests find their own."""
    slots = np.full(len(digests), -1)
    rank, start, left = np.cumsum(taken) - 1, 0, np.arange(len(digests))
    for level, size in enumerate(levels):
        places = start + _places(digests[left], level, size)
        ends = taken[places]
        slots[left[ends]] = rank[places[ends]]
        left, start = left[~ends], start + size
    return slots


def _digest_words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 4)


def _build_bucket(known: pa.Table) -> pa.Table:
    digests = _digest_words(known["digest"])
    levels, taken, slots = build_slots(digests)
    by_slot = np.argsort(slots)
    keepers = np.zeros(len(digests), KEEPER)
    for name in KEEPER.names:
        keepers[name] = known[name].to_numpy()
    first = known.slice(0, 1)
    return pa.table({
        "bucket": first["bucket"], "buckets": first["buckets"], "n_rows": pa.array([int(keepers["size"].sum())], pa.int64()),
        "levels": pa.array([levels], pa.list_(pa.int32())), "taken": [np.packbits(taken).tobytes()],
        "digests": [digests[by_slot].tobytes()], "keepers": [keepers[by_slot].tobytes()],
    })


def _look_up(rows: pa.Table, index: pa.Table) -> pa.Table:
    digests = _digest_words(rows["digest"])
    keepers, known = np.zeros(len(digests), KEEPER), np.zeros(len(digests), bool)
    if index.num_rows and len(digests):
        bucket = index.slice(0, 1).to_pylist()[0]
        taken = np.unpackbits(np.frombuffer(bucket["taken"], np.uint8), count=sum(bucket["levels"])).astype(bool)
        slots = find_slots(digests, bucket["levels"], taken)
        held = np.frombuffer(bucket["digests"], np.uint64).reshape(-1, 4)
        known = (slots >= 0) & (held[slots] == digests).all(axis=1)
        keepers = np.where(known, np.frombuffer(bucket["keepers"], KEEPER)[slots], keepers)
    return pa.table({
        "row": rows["row"], "doc_id": rows["doc_id"], "digest": rows["digest"], "known": known,
        "keep_id": pa.array(keepers["id"], mask=keepers["has_id"] == 0), "keep_row": keepers["row"], "group_size": keepers["size"],
    })


def text_digests(documents: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``digest`` (SHA-256 of the text; null counts as empty) of every row.

    ``row`` tells a row from all others, those of other deliveries included. Written to a
    work table first, so that it stays what it is.
    """
    path = work_dir(documents.sparkSession, "text-digests")
    documents.select(
        F.xxhash64(F.lit(path), F.monotonically_increasing_id()).alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
    ).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _keepers(digests: DataFrame) -> DataFrame:
    """Of each digest the row that stays (largest doc_id, then largest row) and the number of rows."""
    last = F.max(F.struct("doc_id", "row"))
    return digests.groupBy("digest").agg(last.alias("keep"), F.count("*").alias("size"))


def index_texts(digests: DataFrame) -> DataFrame:
    """The index of all texts in ``digests``, so that later deliveries find those seen only once as well."""
    texts = _keepers(digests)
    buckets = F.lit(1 + texts.count() // BUCKET_DIGESTS)
    known = texts.select(
        "digest", F.coalesce("keep.doc_id", F.lit(0)).alias("id"), F.col("keep.doc_id").isNotNull().cast("long").alias("has_id"),
        F.col("keep.row").alias("row"), "size", F.pmod(F.xxhash64("digest"), buckets).cast("int").alias("bucket"), buckets.alias("buckets"),
    )
    path = work_dir(digests.sparkSession, "text-index")
    known.groupBy("bucket").applyInArrow(_build_bucket, INDEX).write.parquet(path)
    return digests.sparkSession.read.parquet(path)


def group_texts(digests: DataFrame, index: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` of every row of ``digests``.

    Rows whose text the index knows get its keeper, which may be of an earlier delivery:
    then none of them is kept. The others are grouped among
    themselves. A bucket that many rows lead to is copied to as many tasks as they need.
    """
    buckets = F.lit((index.agg(F.max("buckets")).first()[0]) or 1)
    rows = digests.withColumn("bucket", F.pmod(F.xxhash64("digest"), buckets).cast("int"))
    tasks = rows.groupBy("bucket").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("tasks"))
    dealt = rows.join(tasks, "bucket").withColumn("part", F.pmod(F.xxhash64("row"), "tasks").cast("int")).drop("tasks")
    parts = tasks.select("bucket", F.explode(F.expr("sequence(0, tasks - 1)")).alias("part"))
    copies = index.join(parts, "bucket")
    found = dealt.groupBy("bucket", "part").cogroup(copies.groupBy("bucket", "part")).applyInArrow(
        _look_up, "row long, doc_id long, digest binary, known boolean, keep_id long, keep_row long, group_size long"
    )
    path = work_dir(digests.sparkSession, "text-lookups")
    found.write.parquet(path)
    found = digests.sparkSession.read.parquet(path)
    new = found.filter("not known").select("row", "doc_id", "digest")
    new = new.join(_keepers(new), "digest").select(
        "row", "doc_id", "digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"), F.col("size").alias("group_size")
    )
    return found.filter("known").drop("known").unionByName(new).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest"
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with exactly its text: the largest doc_id."""
    digests = text_digests(read_table(spark, data_dir, "documents"))
    groups = group_texts(digests, index_texts(digests))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
