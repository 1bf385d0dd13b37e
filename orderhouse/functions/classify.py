"""Flags, segments and tiers.  In every rule the first match wins and the
thresholds are inclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.config import PipelineConfig


def status_is(status: Column, value: str) -> Column:
    """Exact, case-sensitive status test; a NULL status gives NULL."""
    return status == F.lit(value)


def time_of_day_segment(hour: Column) -> Column:
    return (
        F.when(hour.between(11, 13), F.lit("Lunch Rush"))
        .when(hour.between(17, 20), F.lit("Dinner Rush"))
        .otherwise(F.lit("Off-Peak"))
    )


def is_weekend(day: Column) -> Column:
    return F.when(day.isin("Sat", "Sun"), F.lit(True)).otherwise(F.lit(False))


def customer_segment(value: Column, orders: Column, cfg: PipelineConfig) -> Column:
    return (
        F.when(value >= F.lit(cfg.vip_value), F.lit("VIP"))
        .when(value >= F.lit(cfg.regular_value), F.lit("Regular"))
        .when(orders >= 1, F.lit("New"))
        .otherwise(F.lit("Inactive"))
    )


def rider_tier(orders: Column, rating: Column, cfg: PipelineConfig) -> Column:
    r = F.coalesce(rating, F.lit(0).cast("decimal(3,2)"))
    return (
        F.when(
            (orders >= cfg.elite_orders) & (r >= F.lit(cfg.elite_rating).cast("decimal(3,2)")),
            F.lit("Elite"),
        )
        .when(
            (orders >= cfg.experienced_orders)
            & (r >= F.lit(cfg.experienced_rating).cast("decimal(3,2)")),
            F.lit("Experienced"),
        )
        .when(orders >= 1, F.lit("Active"))
        .otherwise(F.lit("Inactive"))
    )


def restaurant_tier(orders: Column, rating: Column, cfg: PipelineConfig) -> Column:
    r = F.coalesce(rating, F.lit(0).cast("decimal(3,2)"))
    return (
        F.when(
            (orders >= cfg.top_rated_orders)
            & (r >= F.lit(cfg.top_rated_rating).cast("decimal(3,2)")),
            F.lit("Top Rated"),
        )
        .when(orders >= cfg.popular_orders, F.lit("Popular"))
        .when(orders >= 1, F.lit("Active"))
        .otherwise(F.lit("New / Inactive"))
    )
