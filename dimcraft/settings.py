"""Session settings sized for the data volume of a run.

The jobs never hard-code partition counts; they rely on these settings and on
adaptive query execution (AQE), which re-plans each stage from the measured size
of its input:

- ``spark.sql.shuffle.partitions`` is the initial number of shuffle partitions.
  It is sized so that, before AQE coalesces them, no partition of the largest
  shuffle exceeds ``target_partition_bytes``; AQE then merges small ones.
- ``spark.sql.files.maxPartitionBytes`` bounds each scan split.
- Skew-join splitting handles hot keys (a team in a fifth of all games, a crawler
  with a tenth of all events) in joins; aggregations absorb them map-side.
- Joins carry no broadcast hints; AQE broadcasts a side only when its measured
  size is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(
    largest_shuffle_bytes: int,
    target_partition_bytes: int = 256 * MB,
    scan_split_bytes: int = 256 * MB,
    broadcast_limit_bytes: int = 64 * MB,
) -> dict[str, str]:
    """Settings for a run whose largest shuffle moves about ``largest_shuffle_bytes``.

    For example, 100 TB of raw input whose biggest shuffle (the box-score dedup or a
    history collect) moves about 30 TB gives 120,000 initial shuffle partitions of at
    most 256 MB, which AQE coalesces where stages are smaller.
    """
    partitions = max(200, math.ceil(largest_shuffle_bytes / target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_limit_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(scan_split_bytes),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set the given runtime SQL settings on the session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


def stream_settings() -> dict[str, str]:
    """Settings for the streaming jobs: per-key state (the date-list job's day sets) kept in
    RocksDB on executor disk and checkpointed incrementally, instead of on the JVM heap."""
    return {
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
