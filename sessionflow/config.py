"""Spark settings sized for a given input, for jobs of this library on a cluster.

Two numbers decide whether tasks fit in executor memory: the size of an input split
(``spark.sql.files.maxPartitionBytes``) and the number of shuffle partitions. Session
messages are JSON text, so a split expands several times when parsed; splits are kept
below the 128 MiB default. Shuffle partitions start high and adaptive execution merges
the small ones and splits skewed ones at run time.
"""

from __future__ import annotations

import math

MIB = 1024 * 1024


# Upper bound on shuffle partitions: beyond it the per-block bookkeeping of a shuffle
# (map outputs x reducers) costs more than the smaller partitions save.
MAX_SHUFFLE_PARTITIONS = 100_000


def scale_settings(input_bytes: int, executor_cores: int, executors: int,
                   split_bytes: int = 64 * MIB, shuffle_bytes_per_partition: int = 128 * MIB,
                   shuffle_fraction: float = 0.1) -> dict[str, str]:
    """Settings for jobs reading about ``input_bytes`` of topic or archive data.

    The jobs shuffle typed columns after parsing and a map-side combine, about
    ``shuffle_fraction`` of what they read. Shuffle partitions are sized so a partition
    holds about ``shuffle_bytes_per_partition`` of that, never fewer than two waves of the
    cluster's cores and never more than ``MAX_SHUFFLE_PARTITIONS``; adaptive execution
    then coalesces small partitions and splits skewed ones.
    """
    cores = max(1, executor_cores * executors)
    wanted = math.ceil(input_bytes * shuffle_fraction / shuffle_bytes_per_partition)
    shuffle = max(2 * cores, min(MAX_SHUFFLE_PARTITIONS, wanted))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(shuffle_bytes_per_partition),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def apply(spark, settings: dict[str, str]) -> None:
    """Set runtime-modifiable settings on a session (the state store provider must be set
    before the session's first stateful query)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
