"""Spark settings the warehouse jobs are designed around.

The jobs run on any session; these are the settings worth setting on a
large cluster.  Adaptive execution coalesces small shuffle partitions,
splits skewed join partitions and switches joins to broadcast when a side
turns out small at run time; the shuffle partition count should be sized so
a partition holds a few hundred MB at the largest stage.  Spark removes
checkpoints once no DataFrame refers to them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def builder(app_name: str = "orderhouse", shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder carrying the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    for k, v in RECOMMENDED.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b
