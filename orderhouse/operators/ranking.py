"""Global ranks computed in parallel.

``rank()`` over a window with no partition key sorts every row in a single
task.  Here rows are first collapsed to distinct values with their counts,
the distinct values are range-partitioned (so each task holds one contiguous
slice of the order), prefix sums run inside each slice, and the slice totals
-- one row per partition, a size fixed by the partition count -- supply the
offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.sources.store import checkpoint_root


def _range_partitions(df: DataFrame) -> int:
    """An explicit partition count for the range exchange (adaptive execution
    never coalesces a repartition with a given count)."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _frozen(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder.

    The partition ids and row positions assigned after a range exchange are
    read by two branches of the plan.  Range bounds come from a sample of the
    input, and rows reach a partition in no fixed order after a shuffle, so
    two evaluations could disagree; a checkpoint fixes one evaluation for
    both, and also survives the loss of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def smaller_counts(values: DataFrame) -> DataFrame:
    """For a DataFrame with columns ``_v`` and ``_c`` (a value and its count,
    one row per distinct value), add ``_smaller``: the total count of strictly
    smaller values."""
    ranged = _frozen(
        values.repartitionByRange(_range_partitions(values), "_v").withColumn(
            "_pid", F.spark_partition_id()
        )
    )
    inside = Window.partitionBy("_pid").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranged = ranged.withColumn("_before", F.coalesce(F.sum("_c").over(inside), F.lit(0)))
    slices = ranged.groupBy("_pid").agg(F.sum("_c").alias("_slice"))
    # One row per partition: ordering them in one task is cheap by construction.
    offsets = slices.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_slice").over(
                Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    return ranged.join(F.broadcast(offsets), "_pid").select(
        "_v", "_c", (F.col("_offset") + F.col("_before")).cast("bigint").alias("_smaller")
    )


def strictly_smaller_count(df: DataFrame, value: Column, out: str) -> DataFrame:
    """Add ``out``: the number of rows of ``df`` whose ``value`` is strictly
    smaller than this row's.  NULL values are neither counted nor ranked."""
    tagged = df.withColumn("_v", value)
    values = (
        tagged.filter(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_c"))
    )
    ranks = smaller_counts(values).select("_v", F.col("_smaller").alias(out))
    return tagged.join(ranks, "_v", "left").drop("_v")


def row_number_within(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Add ``rn``: 1, 2, 3, ... within each ``key`` (NULL keys one group) in
    ``order``; rows tied on every order column get distinct numbers in any
    order among them."""
    numbered = positions_within(df, key, order)
    return numbered.select(*df.columns, (F.col("_position") + 1).cast("int").alias("rn"))


def positions_within(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """Add ``_position``, 0, 1, 2, ... within each ``key`` (NULL keys one group)
    in ``order``, and ``_size``, the number of rows of the key.

    Equivalent to ``row_number()`` over ``Window.partitionBy(key)`` but safe
    for a key that holds a large share of all rows.  Rows are range-
    partitioned on (key, order), so a hot key is spread over several
    partitions; each row's position inside its partition comes from
    ``monotonically_increasing_id`` after the partition is sorted, and the
    counts of the same key in earlier partitions (one row per partition and
    key) supply the offset.
    """
    sort_cols = [F.col(key).asc_nulls_first(), *order]
    ranged = _frozen(
        df.repartitionByRange(_range_partitions(df), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    pieces = ranged.groupBy("_pid", F.col(key).alias("_key")).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    earlier = Window.partitionBy("_key").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pieces = pieces.withColumn("_off", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).withColumn(
        "_size", F.sum("_cnt").over(Window.partitionBy("_key"))
    )
    joined = ranged.join(
        pieces,
        (ranged["_pid"] == pieces["_pid"]) & ranged[key].eqNullSafe(pieces["_key"]),
    )
    position = F.col("_off") + (F.col("_mid") - F.col("_first"))
    return joined.select(*[ranged[c] for c in df.columns], position.alias("_position"), "_size")
