"""Approximate and sampled answers for large data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.sources.store import checkpoint_root

_U53 = float(2**53)


def uniform(seed: int, *cols: Column | str) -> Column:
    """A deterministic uniform draw in [0, 1) from a hash of ``seed`` and the
    given columns: the same row gets the same draw on any partitioning."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_U53)


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact order counts and HyperLogLog estimates of distinct customers per restaurant.

    Each partition builds one sketch per restaurant and the sketches merge
    after the shuffle, so a hot restaurant costs one sketch per partition.  A
    sketch grows with its customers up to a fixed size, so many small
    restaurants need little memory.  With ``rsd`` 0.01 the estimate is within 5%
    of the truth by a wide margin; small counts are nearly exact.
    """
    bits = math.ceil(2 * math.log2(1.04 / rsd))
    return (
        clean.filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", bits)).alias("approx_unique_customers"),
        )
    )


def approx_order_value_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per city: exact order count and approximate median, 90th and 99th
    percentile of ``grand_total`` (rank error at most n / accuracy)."""
    q = F.percentile_approx("grand_total", [0.5, 0.9, 0.99], accuracy)
    g = clean.groupBy("city").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select(
        "city",
        "orders",
        F.col("_q")[0].cast("decimal(19,4)").alias("p50"),
        F.col("_q")[1].cast("decimal(19,4)").alias("p90"),
        F.col("_q")[2].cast("decimal(19,4)").alias("p99"),
    )


def heavy_restaurants(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Restaurants taking at least ``share`` of all orders with a restaurant.

    One aggregation pass: every partition counts its rows per restaurant
    before the shuffle, so the hot restaurant arrives as one partial count
    per partition.  The counts are exact, which meets any error bound on the
    estimate.  The counts (one row per restaurant) are materialised once in
    the checkpoint folder, so the orders are read once; their sum is read
    back as one number.
    """
    checkpoint_root(clean.sparkSession)
    counts = (
        clean.filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(F.count(F.lit(1)).alias("est_orders"))
        .checkpoint(eager=True)
    )
    total = counts.agg(F.sum("est_orders")).first()[0] or 0
    return counts.filter(F.col("est_orders") >= F.lit(share * total)).select(
        "restaurant_id", "est_orders"
    )


def sample_by_city(clean: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded sample of the clean orders of every city.

    Each order is kept with probability ``fraction``, independently of all
    others: if a hash of the seed and its id lies below it.  One pass without a
    shuffle; the same seed gives the same rows on any partitioning.
    """
    return clean.where(uniform(seed, "order_id") < fraction).select(
        "order_id", "city", "order_datetime", "grand_total"
    )
