"""Tables that analysts read directly: the wide order table, customers' segments
over time, repeat customers, and accounts that belong together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.config import PipelineConfig
from orderhouse.functions import classify
from orderhouse.functions.calendar import wall_micros
from orderhouse.functions.exact import pct_half_up
from orderhouse.functions.text import trim_spaces
from orderhouse.operators.components import connected_components

DAY_US = 86_400_000_000


def _one_per_key(dimension: DataFrame, key: str, *columns: str) -> DataFrame:
    """The given columns of one row per key, the smallest."""
    row = F.min(F.struct(*columns)).alias("row")
    return dimension.where(F.col(key).isNotNull()).groupBy(key).agg(row).select(key, "row.*")


def order_wide_mart(
    fact: DataFrame, dim_customer: DataFrame, dim_rider: DataFrame, dim_restaurant: DataFrame
) -> DataFrame:
    """Every fact row once, with the names and tiers of its customer, rider and
    restaurant; NULL where the master lists do not know them."""
    customers = _one_per_key(dim_customer, "customer_id", "customer_name", "home_city", "customer_segment")
    riders = _one_per_key(dim_rider, "rider_id", "rider_name", "vehicle", "rider_tier")
    restaurants = _one_per_key(dim_restaurant, "restaurant_id", "restaurant_name", "restaurant_tier")
    orders = fact.select(
        "order_id",
        "order_date",
        "city",
        "cuisine_type",
        "delivery_status",
        "customer_id",
        "rider_id",
        "restaurant_id",
        "grand_total",
    )
    wide = (
        orders.join(customers, "customer_id", "left")
        .join(riders, "rider_id", "left")
        .join(restaurants, "restaurant_id", "left")
    )
    added = [c for dim in (customers, riders, restaurants) for c in dim.columns[1:]]
    return wide.select(*orders.columns, *added)


def customer_segment_history(clean: DataFrame, cfg: PipelineConfig = PipelineConfig()) -> DataFrame:
    """From when to when each customer was in which segment, by all their
    orders up to the end of a day.  Totals never fall, so no segment returns.

    Orders are summed by day first: the running totals pass over one row per
    customer and day, however many orders a customer has.
    """
    days = (
        clean.where("customer_id is not null")
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("grand_total").alias("value"))
    )
    so_far = Window.partitionBy("customer_id").orderBy("order_date")
    totals = days.select(
        "customer_id",
        "order_date",
        F.sum("orders").over(so_far).alias("orders"),
        F.sum("value").over(so_far).cast("decimal(29,4)").alias("value"),
    )
    segment = classify.customer_segment(F.col("value"), F.col("orders"), cfg)
    first = F.min(F.struct("order_date", "orders", "value")).alias("first")
    held = totals.groupBy("customer_id", segment.alias("customer_segment")).agg(first)
    following = F.lead("first.order_date").over(Window.partitionBy("customer_id").orderBy("first.order_date"))
    return held.select(
        "customer_id",
        "customer_segment",
        F.col("first.order_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"),
        F.col("first.orders").alias("total_orders"),
        F.col("first.value").alias("lifetime_value"),
    )


def restaurant_repeat_rate(fact: DataFrame, days: int = 30) -> DataFrame:
    """Per restaurant and month, how many of its customers ordered there again
    within ``days`` days of an order of that month."""
    times = (
        fact.where("restaurant_id is not null and customer_id is not null")
        .select("restaurant_id", "customer_id", "order_month", wall_micros(F.col("order_datetime")).alias("at"))
        .distinct()
    )
    following = F.lead("at").over(Window.partitionBy("restaurant_id", "customer_id").orderBy("at"))
    again = F.coalesce(following - F.col("at") <= days * DAY_US, F.lit(False))
    months = (
        times.withColumn("again", again)
        .groupBy("restaurant_id", "customer_id", "order_month")
        .agg(F.bool_or("again").alias("again"))
        .groupBy("restaurant_id", "order_month")
        .agg(F.count(F.lit(1)).alias("customers"), F.count_if("again").alias("repeat_customers"))
    )
    return months.select("*", pct_half_up("repeat_customers", "customers").alias("repeat_rate_pct"))


def _phone_number(phone: Column) -> Column:
    """The last ten digits as a number; NULL if there are fewer."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)).cast("long"))


def linked_customer_accounts(customers: DataFrame) -> DataFrame:
    """Groups of accounts that share phone numbers, directly or through others.

    The graph is one of phone numbers, which an account with several links: it
    has no edge per pair of accounts, so a number that very many share costs
    no more than its rows.
    """
    accounts = (
        customers.select(F.nullif(trim_spaces("customer_id"), F.lit("")).alias("customer_id"), _phone_number(F.col("phone")).alias("number"))
        .where("customer_id is not null")
        .distinct()
    )
    first = accounts.groupBy("customer_id").agg(F.min("number").alias("first"))
    links = accounts.where("number is not null").join(first, "customer_id")
    groups = connected_components(links, "first", "number").toDF("first", "component")
    placed = first.join(groups, "first", "left").select("customer_id", "component")
    linked = placed.where("component is not null")
    sizes = linked.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size")
    )
    alone = placed.where("component is null").select(
        "customer_id", F.col("customer_id").alias("group_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    return linked.join(sizes, "component").select("customer_id", "group_id", "group_size").unionByName(alone)
