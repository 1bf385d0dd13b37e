"""Gaps between consecutive events of a key, without one task per key.

A plain ``lag`` window partitioned by the key sends every event of a key to
one task, so a key holding a large share of all rows would stall the job.
Here events are first split into (key, time bucket) groups: the window runs
inside each bucket, each bucket is reduced to its first and last time, and a
second window over the much smaller bucket rows adds the gaps that cross
bucket boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.calendar import wall_micros


def consecutive_gap_stats(
    df: DataFrame, key: str, ts: str, bucket_us: int = 3_600_000_000
) -> DataFrame:
    """Per key: ``n`` events, ``first_us``, ``last_us`` (wall-clock microseconds
    since the start of 1970) and ``max_gap_us``, the largest difference in microseconds between consecutive events in time
    order (NULL with fewer than two events)."""
    micros = wall_micros(F.col(ts))
    ev = df.select(F.col(key), micros.alias("_t"), F.floor(micros / bucket_us).alias("_b"))
    inner = Window.partitionBy(key, "_b").orderBy("_t")
    ev = ev.withColumn("_gap", F.col("_t") - F.lag("_t").over(inner))
    per_bucket = ev.groupBy(key, "_b").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max("_gap").alias("_inner_max"),
    )
    across = Window.partitionBy(key).orderBy("_b")
    per_bucket = per_bucket.withColumn(
        "_cross", F.col("_first") - F.lag("_last").over(across)
    )
    g = per_bucket.groupBy(key).agg(
        F.sum("_n").alias("n"),
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.max(F.greatest("_inner_max", "_cross")).alias("max_gap_us"),
    )
    return g.select(
        key,
        F.col("n").cast("bigint").alias("n"),
        F.col("_first").alias("first_us"),
        F.col("_last").alias("last_us"),
        "max_gap_us",
    )
