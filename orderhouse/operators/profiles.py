"""Per-entity summaries of clean orders.

Each summary is one ``groupBy`` with partial (map-side) aggregation, so a hot
restaurant or customer is pre-combined in every input partition before the
shuffle.  Means are kept as exact sums and counts and divided once
(``orderhouse.functions.exact``); modes use Spark's ``mode`` with
deterministic tie-breaking, which returns the smallest value in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.exact import mean_half_up, pct_half_up


def _status_count(value: str):
    return F.count_if(F.col("delivery_status") == F.lit(value))


def customer_summary(clean: DataFrame) -> DataFrame:
    """Per customer id (NULL one group): counts, value, rating, dates, statuses,
    preferred payment and city."""
    g = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("grand_total").alias("lifetime_value"),
        F.count("grand_total").alias("_gt_n"),
        F.sum("customer_rating").alias("_r_sum"),
        F.count("customer_rating").alias("_r_n"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        _status_count("Delivered").alias("delivered_orders"),
        _status_count("Cancelled").alias("cancelled_orders"),
        F.mode("payment_method", True).alias("preferred_payment"),
        F.mode("city", True).alias("most_ordered_from_city"),
    )
    return customer_columns(g)


def customer_columns(g: DataFrame) -> DataFrame:
    """The columns of a customer summary from sums and counts."""
    return g.select(
        "customer_id",
        "total_orders",
        F.col("lifetime_value").cast("decimal(29,4)").alias("lifetime_value"),
        mean_half_up("lifetime_value", "_gt_n", 2, "decimal(18,2)").alias("avg_order_value"),
        mean_half_up("_r_sum", "_r_n", 2, "decimal(3,2)").alias("avg_rating_given"),
        "first_order_date",
        "last_order_date",
        "delivered_orders",
        "cancelled_orders",
        "preferred_payment",
        "most_ordered_from_city",
    )


def rider_summary(clean: DataFrame) -> DataFrame:
    """Per non-NULL rider id: deliveries by status, rating, fees, customers,
    city and dates."""
    g = (
        clean.filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(
            F.count(F.lit(1)).alias("total_deliveries"),
            _status_count("Delivered").alias("successful_deliveries"),
            _status_count("Failed Delivery").alias("failed_deliveries"),
            _status_count("Cancelled").alias("cancelled_deliveries"),
            F.sum("customer_rating").alias("_r_sum"),
            F.count("customer_rating").alias("_r_n"),
            F.sum("delivery_fee").alias("_fees"),
            F.count_distinct("customer_id").alias("unique_customers_served"),
            F.mode("city", True).alias("most_active_city"),
            F.min("order_date").alias("first_delivery_date"),
            F.max("order_date").alias("last_delivery_date"),
        )
    )
    return rider_columns(g)


def rider_columns(g: DataFrame) -> DataFrame:
    """The columns of a rider summary from sums and counts."""
    return g.select(
        "rider_id",
        "total_deliveries",
        "successful_deliveries",
        "failed_deliveries",
        "cancelled_deliveries",
        pct_half_up("successful_deliveries", "total_deliveries").alias("success_rate_pct"),
        mean_half_up("_r_sum", "_r_n", 2, "decimal(3,2)").alias("avg_customer_rating"),
        F.round("_fees", 2).cast("decimal(28,2)").alias("total_delivery_fees_earned"),
        "unique_customers_served",
        "most_active_city",
        "first_delivery_date",
        "last_delivery_date",
    )


def restaurant_summary(clean: DataFrame) -> DataFrame:
    """Per restaurant id (NULL one group): orders, successes, revenue, value,
    rating, customers, city and dates."""
    g = clean.groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        _status_count("Delivered").alias("successful_orders"),
        F.sum("grand_total").alias("_rev"),
        F.count("grand_total").alias("_gt_n"),
        F.sum("customer_rating").alias("_r_sum"),
        F.count("customer_rating").alias("_r_n"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.mode("city", True).alias("most_common_delivery_city"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return restaurant_columns(g)


def restaurant_columns(g: DataFrame) -> DataFrame:
    """The columns of a restaurant summary from sums and counts."""
    return g.select(
        "restaurant_id",
        "total_orders",
        "successful_orders",
        F.round("_rev", 2).cast("decimal(28,2)").alias("total_revenue"),
        mean_half_up("_rev", "_gt_n", 2, "decimal(18,2)").alias("avg_order_value"),
        mean_half_up("_r_sum", "_r_n", 2, "decimal(3,2)").alias("avg_rating_received"),
        "unique_customers",
        "most_common_delivery_city",
        "first_order_date",
        "last_order_date",
    )
