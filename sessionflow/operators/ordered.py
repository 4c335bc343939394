"""Passes over rows in order within a key, without gathering a key's rows in one task.

Rows are split by range of key and order, so a key with a large share of the rows lies in
many parts. What a part needs of the one before it is that part's last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.sources.tables import work_dir

# Bits of a place that number the rows within a part.
_PART_BITS = 33


def put_in_order(rows: DataFrame, order: Sequence[str | Column], at: str = "at") -> DataFrame:
    """``rows`` as a stored table with ``at``, a number that grows in the given order.

    Numbers are distinct, with gaps between parts. Rows equal in ``order`` get neighbouring
    numbers in no particular order; make the order complete to spread many such rows.
    """
    path = work_dir(rows.sparkSession, "ordered")
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.withColumn(at, F.monotonically_increasing_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_previous(rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], previous: str = "previous") -> DataFrame:
    """``rows`` with ``previous``: the row before in ``order`` with equal ``keys``, as a struct; null for the first."""
    stored = put_in_order(rows, [*keys, *order], "_at").withColumn("_part", F.shiftright("_at", _PART_BITS))
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    before = F.lag(row).over(Window.partitionBy("_part", *keys).orderBy("_at"))
    # One row for each part: its first place, and the last row of the part before it.
    ends = stored.groupBy("_part").agg(F.min("_at").alias("_first"), F.max_by(row, "_at").alias("_last"))
    ends = ends.select("_first", F.lag("_last").over(Window.orderBy("_part")).alias("_carried"))
    joined = stored.withColumn(previous, before).join(F.broadcast(ends), F.col("_at") == F.col("_first"), "left")
    same_key = F.lit(True)
    for key in keys:
        same_key &= F.col(f"`{key}`").eqNullSafe(F.col("_carried")[key])
    return joined.withColumn(previous, F.coalesce(previous, F.when(same_key, F.col("_carried")))).select(*[f"`{c}`" for c in rows.columns], previous)
