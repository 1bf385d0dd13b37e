"""Gold layer: the order fact and the customer, rider and restaurant
dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.config import PipelineConfig
from orderhouse.functions import classify
from orderhouse.operators import profiles


def fct_delivery(clean: DataFrame, cfg: PipelineConfig = PipelineConfig()) -> DataFrame:
    """One row per clean order: amounts rounded to cents, status flags, time
    segment, weekend and high-value flags.  A single projection: no shuffle."""
    status = F.col("delivery_status")
    return clean.select(
        "order_id",
        "customer_id",
        "rider_id",
        "restaurant_id",
        "order_datetime",
        "order_date",
        "order_month",
        "order_hour",
        "order_day_of_week",
        "city",
        "cuisine_type",
        "payment_method",
        "delivery_status",
        "item_count",
        F.round("order_total", 2).cast("decimal(18,2)").alias("order_total"),
        F.round("delivery_fee", 2).cast("decimal(18,2)").alias("delivery_fee"),
        F.round("grand_total", 2).cast("decimal(18,2)").alias("grand_total"),
        "customer_rating",
        classify.status_is(status, "Delivered").alias("is_delivered"),
        classify.status_is(status, "Cancelled").alias("is_cancelled"),
        classify.status_is(status, "Failed Delivery").alias("is_failed"),
        F.col("customer_rating").isNotNull().alias("is_rated"),
        classify.time_of_day_segment(F.col("order_hour")).alias("time_of_day_segment"),
        classify.is_weekend(F.col("order_day_of_week")).alias("is_weekend"),
        (F.col("order_total") > F.lit(cfg.high_value_total)).alias("is_high_value_order"),
    )


def dim_customer(
    customers: DataFrame, clean: DataFrame, cfg: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Every master customer row with lifetime metrics and a segment."""
    attrs = customers.select(
        "customer_id",
        "customer_name",
        F.col("city").alias("home_city"),
        "phone",
        F.col("signup_date").cast("date").alias("signup_date"),
    )
    s = profiles.customer_summary(clean)
    j = attrs.join(s, "customer_id", "left")
    zero = F.lit(0)
    total = F.coalesce("total_orders", zero.cast("bigint"))
    value = F.coalesce("lifetime_value", zero.cast("decimal(29,4)"))
    return j.select(
        "customer_id",
        "customer_name",
        "home_city",
        "phone",
        "signup_date",
        total.alias("total_orders"),
        value.cast("decimal(29,4)").alias("lifetime_value"),
        F.coalesce("avg_order_value", zero.cast("decimal(18,2)")).alias("avg_order_value"),
        "avg_rating_given",
        "first_order_date",
        "last_order_date",
        F.coalesce("delivered_orders", zero.cast("bigint")).alias("delivered_orders"),
        F.coalesce("cancelled_orders", zero.cast("bigint")).alias("cancelled_orders"),
        "preferred_payment",
        "most_ordered_from_city",
        classify.customer_segment(value, total, cfg).alias("customer_segment"),
    )


def dim_rider(
    riders: DataFrame, clean: DataFrame, cfg: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Every master rider row with delivery counts, success rate and a tier."""
    attrs = riders.select(
        "rider_id", "rider_name", F.col("city").alias("base_city"), "vehicle"
    )
    s = profiles.rider_summary(clean)
    j = attrs.join(s, "rider_id", "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce("total_deliveries", zero)
    return j.select(
        "rider_id",
        "rider_name",
        "base_city",
        "vehicle",
        total.alias("total_deliveries"),
        F.coalesce("successful_deliveries", zero).alias("successful_deliveries"),
        F.coalesce("failed_deliveries", zero).alias("failed_deliveries"),
        F.coalesce("cancelled_deliveries", zero).alias("cancelled_deliveries"),
        F.coalesce("success_rate_pct", F.lit(0).cast("decimal(5,2)")).alias("success_rate_pct"),
        "avg_customer_rating",
        F.coalesce("total_delivery_fees_earned", F.lit(0).cast("decimal(28,2)")).alias(
            "total_delivery_fees_earned"
        ),
        F.coalesce("unique_customers_served", zero).alias("unique_customers_served"),
        "most_active_city",
        "first_delivery_date",
        "last_delivery_date",
        classify.rider_tier(total, F.col("avg_customer_rating"), cfg).alias("rider_tier"),
    )


def dim_restaurant(
    restaurants: DataFrame, clean: DataFrame, cfg: PipelineConfig = PipelineConfig()
) -> DataFrame:
    """Every master restaurant row with orders, revenue, rating, reach and a tier."""
    attrs = restaurants.select(
        "restaurant_id", "restaurant_name", "cuisine_type", F.col("city").alias("base_city")
    )
    s = profiles.restaurant_summary(clean)
    j = attrs.join(s, "restaurant_id", "left")
    zero = F.lit(0).cast("bigint")
    total = F.coalesce("total_orders", zero)
    return j.select(
        "restaurant_id",
        "restaurant_name",
        "cuisine_type",
        "base_city",
        total.alias("total_orders"),
        F.coalesce("successful_orders", zero).alias("successful_orders"),
        F.coalesce("total_revenue", F.lit(0).cast("decimal(28,2)")).alias("total_revenue"),
        F.coalesce("avg_order_value", F.lit(0).cast("decimal(18,2)")).alias("avg_order_value"),
        "avg_rating_received",
        F.coalesce("unique_customers", zero).alias("unique_customers"),
        "most_common_delivery_city",
        "first_order_date",
        "last_order_date",
        classify.restaurant_tier(total, F.col("avg_rating_received"), cfg).alias(
            "restaurant_tier"
        ),
    )
