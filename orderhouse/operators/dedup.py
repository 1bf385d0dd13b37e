"""Keep-latest deduplication of orders.

The winner of an order id is the row with the latest ``order_datetime``, then
the highest clamped ``order_total``; remaining ties are broken by the other
columns so that every run, partitioning and stream picks the same row.

Most ids have one row, which wins without a comparison and is not moved: only
hashes of the ids are shuffled to find the ids that repeat.

Among rows of those, the winner is ``row_number() = 1`` over the order id.  Spark plans this
filter as a group limit on both sides of the shuffle: every input partition
is sorted and cut to its best row per id before anything moves, so a hot id
(an extract that stamps one id on a large share of rows) arrives at its
reducer as one row per map partition, never as the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.operators.cleaning import clamp_money
from orderhouse.operators.membership import may_be_in
from orderhouse.operators.ranking import row_number_within


def _repeats(df: DataFrame, key: str) -> Column:
    """A condition that holds for all rows of a ``key`` with several rows, and for
    all or none of any other key."""
    hashed = F.xxhash64(key)
    again = df.select(hashed.alias("_hash")).groupBy("_hash").count().where("count > 1")
    return may_be_in(again, "_hash", hashed)


def latest_per_key(
    df: DataFrame,
    key: str,
    rank_cols: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the row with the
    largest ``rank_cols``, values unchanged.  Remaining ties are broken by the
    other columns, descending, a missing value counting as the smallest."""
    columns = list(columns or df.columns)
    order = [c.desc_nulls_last() for c in rank_cols] + [F.col(c).desc_nulls_last() for c in columns]
    w = Window.partitionBy(key).orderBy(*order)
    repeats = _repeats(df, key)
    best = df.filter(repeats).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
    return df.filter(~repeats).select(*columns).unionByName(best.select(*columns))


def order_rank_cols() -> list[Column]:
    """Order time, then clamped order total, both descending."""
    return [F.col("order_datetime"), clamp_money(F.col("order_total"))]


def keep_latest(valid: DataFrame) -> DataFrame:
    """The winning raw row per order id among valid rows."""
    return latest_per_key(valid, "order_id", order_rank_cols())


def superseded(valid: DataFrame) -> DataFrame:
    """The valid rows that lose to another one of their order id: all rows minus
    the winners as multisets, so a winner's extra copies are among them."""
    rows = valid.filter(_repeats(valid, "order_id"))
    return rows.exceptAll(keep_latest(rows).select(*rows.columns))


def dedup_rank(valid: DataFrame) -> DataFrame:
    """Number the valid rows of each order id, latest first, then by the
    higher clamped total: the ranking that ``keep_latest`` resolves to its
    first row."""
    rows = valid.select(
        "order_id", "order_datetime", clamp_money(F.col("order_total")).alias("order_total")
    )
    return row_number_within(
        rows, "order_id", [F.col("order_datetime").desc(), F.col("order_total").desc()]
    )
