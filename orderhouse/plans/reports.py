"""Business reports over the gold fact and dimensions.

Each report aggregates first and only then applies windows, so every window
runs over already-combined rows (one per city and hour, per restaurant and
month, ...) rather than over raw orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.config import PipelineConfig, as_of_date
from orderhouse.functions.exact import mean_half_up, pct_half_up, ratio_half_up
from orderhouse.operators.gaps import consecutive_gap_stats
from orderhouse.operators.ranking import strictly_smaller_count
from orderhouse.sources.store import checkpoint_root


def _true_count(flag: str):
    return F.count_if(F.col(flag))


def daily_city_kpis(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("order_date", "city").agg(
        F.count(F.lit(1)).alias("orders"),
        _true_count("is_delivered").alias("delivered"),
        _true_count("is_cancelled").alias("cancelled"),
        _true_count("is_failed").alias("failed"),
        F.sum("grand_total").alias("_gross"),
        F.sum("customer_rating").alias("_r_sum"),
        F.count("customer_rating").alias("_r_n"),
    )
    return g.select(
        "order_date",
        "city",
        "orders",
        "delivered",
        "cancelled",
        "failed",
        F.col("_gross").cast("decimal(28,2)").alias("gross_total"),
        mean_half_up("_r_sum", "_r_n", 2, "decimal(3,2)").alias("avg_rating"),
    )


def monthly_cuisine_revenue(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("order_month", "cuisine_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("grand_total").alias("_gross"),
        F.sum(F.when(F.col("is_delivered"), F.col("grand_total"))).alias("_deliv"),
        F.count("grand_total").alias("_n"),
    )
    return g.select(
        "order_month",
        "cuisine_type",
        "orders",
        F.col("_gross").cast("decimal(28,2)").alias("gross_total"),
        F.coalesce(F.col("_deliv"), F.lit(0)).cast("decimal(28,2)").alias("delivered_total"),
        mean_half_up("_gross", "_n", 2, "decimal(18,2)").alias("avg_order_value"),
    )


def peak_hour_heatmap(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("order_day_of_week", "order_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("grand_total").alias("_gross"),
        F.count("grand_total").alias("_n"),
    )
    # At most 7 x 24 rows: the total over them is a tiny single-partition window.
    g = g.withColumn("_all", F.sum("orders").over(Window.partitionBy()))
    return g.select(
        "order_day_of_week",
        "order_hour",
        "orders",
        pct_half_up("orders", "_all").alias("share_pct"),
        mean_half_up("_gross", "_n", 2, "decimal(18,2)").alias("avg_grand_total"),
    )


def _share_within(g: DataFrame, part: list[str], count_col: str = "orders") -> DataFrame:
    return g.withColumn("_whole", F.sum(count_col).over(Window.partitionBy(*part)))


def time_segment_mix(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("city", "time_of_day_segment").agg(F.count(F.lit(1)).alias("orders"))
    g = _share_within(g, ["city"])
    return g.select(
        "city", "time_of_day_segment", "orders", pct_half_up("orders", "_whole").alias("share_pct")
    )


def payment_mix_by_city(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("city", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("grand_total").alias("_gross")
    )
    g = _share_within(g, ["city"])
    return g.select(
        "city",
        "payment_method",
        "orders",
        pct_half_up("orders", "_whole").alias("share_pct"),
        F.col("_gross").cast("decimal(28,2)").alias("gross_total"),
    )


def weekend_vs_weekday(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("cuisine_type", "is_weekend").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("grand_total").alias("_gross"),
        F.count("grand_total").alias("_n"),
        _true_count("is_delivered").alias("_deliv"),
    )
    return g.select(
        "cuisine_type",
        "is_weekend",
        "orders",
        mean_half_up("_gross", "_n", 2, "decimal(18,2)").alias("avg_order_value"),
        pct_half_up("_deliv", "orders").alias("delivered_pct"),
    )


def segment_summary(dim_customer: DataFrame) -> DataFrame:
    g = dim_customer.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("lifetime_value").alias("_ltv"),
        F.count("lifetime_value").alias("_n"),
        F.sum("total_orders").alias("orders"),
    )
    return g.select(
        "customer_segment",
        "customers",
        F.col("_ltv").cast("decimal(38,4)").alias("total_lifetime_value"),
        mean_half_up("_ltv", "_n", 2, "decimal(18,2)").alias("avg_lifetime_value"),
        F.col("orders").cast("bigint").alias("orders"),
    )


def rider_tier_summary(dim_rider: DataFrame) -> DataFrame:
    g = dim_rider.groupBy("rider_tier").agg(
        F.count(F.lit(1)).alias("riders"),
        F.sum("total_deliveries").alias("deliveries"),
        F.sum("total_delivery_fees_earned").alias("_fees"),
        F.sum("success_rate_pct").alias("_rate_sum"),
        F.count("success_rate_pct").alias("_rate_n"),
    )
    return g.select(
        "rider_tier",
        "riders",
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("_fees").cast("decimal(38,2)").alias("fees"),
        mean_half_up("_rate_sum", "_rate_n", 2, "decimal(5,2)").alias("avg_success_rate"),
    )


def restaurant_tier_summary(dim_restaurant: DataFrame) -> DataFrame:
    g = dim_restaurant.groupBy("restaurant_tier").agg(
        F.count(F.lit(1)).alias("restaurants"),
        F.sum("total_orders").alias("orders"),
        F.sum("total_revenue").alias("_rev"),
        F.sum("avg_rating_received").alias("_r_sum"),
        F.count("avg_rating_received").alias("_r_n"),
    )
    return g.select(
        "restaurant_tier",
        "restaurants",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("_rev").cast("decimal(38,2)").alias("revenue"),
        mean_half_up("_r_sum", "_r_n", 2, "decimal(3,2)").alias("avg_rating"),
    )


def _top_k_with_ties(g: DataFrame, part: str, measure: str, k: int, rank_name: str) -> DataFrame:
    """Keep rows whose rank (1 + rows of the same ``part`` with a strictly
    larger ``measure``) is at most ``k``.  Spark plans ``rank() <= k`` with a
    partial group limit before the shuffle, so each partition forwards at most
    k rows (plus ties) per group."""
    w = Window.partitionBy(part).orderBy(F.col(measure).desc())
    return g.withColumn(rank_name, F.rank().over(w)).filter(F.col(rank_name) <= k)


def top_restaurants_per_city(fact: DataFrame, k: int = 10) -> DataFrame:
    g = (
        fact.filter(F.col("restaurant_id").isNotNull())
        .groupBy("city", "restaurant_id")
        .agg(F.sum("grand_total").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    g = g.select("city", "restaurant_id", F.col("revenue").cast("decimal(28,2)").alias("revenue"), "orders")
    return _top_k_with_ties(g, "city", "revenue", k, "revenue_rank").select(
        "city", "restaurant_id", "revenue", "orders", F.col("revenue_rank").cast("int")
    )


def top_riders_per_city(fact: DataFrame, k: int = 5) -> DataFrame:
    g = (
        fact.filter(F.col("rider_id").isNotNull())
        .groupBy("city", "rider_id")
        .agg(_true_count("is_delivered").alias("delivered"), F.count(F.lit(1)).alias("orders"))
        .filter(F.col("delivered") >= 1)
    )
    return _top_k_with_ties(g, "city", "delivered", k, "delivered_rank").select(
        "city", "rider_id", "delivered", "orders", F.col("delivered_rank").cast("int")
    )


def signup_cohort_activity(fact: DataFrame, customers: DataFrame) -> DataFrame:
    cohorts = (
        customers.filter(F.col("signup_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("_signup"))
        .select("customer_id", F.trunc("_signup", "month").alias("signup_month"))
    )
    sizes = cohorts.groupBy("signup_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        fact.filter(F.col("customer_id").isNotNull())
        .select("customer_id", "order_month")
        .distinct()
        .join(cohorts, "customer_id")
        .groupBy("signup_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    months = (
        (F.year("order_month") - F.year("signup_month")) * 12
        + (F.month("order_month") - F.month("signup_month"))
    ).cast("int")
    return active.join(sizes, "signup_month").select(
        "signup_month",
        "order_month",
        "cohort_size",
        "active_customers",
        months.alias("months_since_signup"),
    )


def customer_order_gaps(fact: DataFrame) -> DataFrame:
    s = consecutive_gap_stats(
        fact.filter(F.col("customer_id").isNotNull()), "customer_id", "order_datetime"
    ).filter(F.col("n") >= 2)
    span = "(last_us - first_us)"
    return s.select(
        "customer_id",
        F.col("n").alias("orders"),
        ratio_half_up(span, "(n - 1) * 86400000000", 2, "decimal(12,2)").alias("avg_gap_days"),
        ratio_half_up("max_gap_us", "86400000000", 2, "decimal(12,2)").alias("max_gap_days"),
    )


def restaurant_running_revenue(fact: DataFrame) -> DataFrame:
    g = (
        fact.filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id", "order_month")
        .agg(F.sum("grand_total").alias("_rev"), F.count(F.lit(1)).alias("monthly_orders"))
    )
    w = (
        Window.partitionBy("restaurant_id")
        .orderBy("order_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return g.select(
        "restaurant_id",
        "order_month",
        F.col("_rev").cast("decimal(28,2)").alias("monthly_revenue"),
        F.sum("_rev").over(w).cast("decimal(38,2)").alias("cumulative_revenue"),
        "monthly_orders",
    )


def high_value_share(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("city", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        _true_count("is_high_value_order").alias("high_value_orders"),
    )
    return g.select(
        "city",
        "order_month",
        "orders",
        "high_value_orders",
        pct_half_up("high_value_orders", "orders").alias("high_value_pct"),
    )


def revenue_rollup(fact: DataFrame) -> DataFrame:
    g = fact.rollup("city", "cuisine_type").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("grand_total").alias("_gross"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("city_cuisine"))
        .when(F.col("_gid") == 1, F.lit("city"))
        .otherwise(F.lit("all"))
    )
    return g.select(
        level.alias("level"),
        "city",
        "cuisine_type",
        "orders",
        F.col("_gross").cast("decimal(28,2)").alias("gross_total"),
    )


def rating_distribution(fact: DataFrame) -> DataFrame:
    g = (
        fact.filter(F.col("customer_rating").isNotNull())
        .groupBy("cuisine_type", "customer_rating")
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    g = _share_within(g, ["cuisine_type"], "ratings")
    return g.select(
        "cuisine_type",
        "customer_rating",
        "ratings",
        pct_half_up("ratings", "_whole").alias("share_pct"),
    )


def customer_rfm_scores(fact: DataFrame, cfg: PipelineConfig = PipelineConfig()) -> DataFrame:
    base = (
        fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("grand_total").alias("_monetary"),
        )
        .select(
            "customer_id",
            F.datediff(as_of_date(cfg.as_of), F.col("_last")).cast("int").alias("recency_days"),
            "frequency",
            F.col("_monetary").cast("decimal(28,2)").alias("monetary"),
        )
    )
    # One row per customer, read by each of the three rankings and the count.
    checkpoint_root(fact.sparkSession)
    base = base.checkpoint()
    # "Worse" is larger recency, smaller frequency, smaller monetary value.
    scored = strictly_smaller_count(base, F.col("recency_days") * -1, "_b_r")
    scored = strictly_smaller_count(scored, F.col("frequency"), "_b_f")
    scored = strictly_smaller_count(scored, F.col("monetary"), "_b_m")
    n = base.count()

    def score(b: str):
        return (F.lit(1) + F.expr(f"({b} * 5) div {max(n, 1)}")).cast("int")

    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score("_b_r").alias("r_score"),
        score("_b_f").alias("f_score"),
        score("_b_m").alias("m_score"),
    )


def rider_daily_load(fact: DataFrame) -> DataFrame:
    daily = (
        fact.filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id", "order_date")
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    g = daily.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_cnt").alias("total_orders"),
        F.max("_cnt").alias("max_daily_orders"),
        F.min_by("order_date", F.struct(-F.col("_cnt"), F.col("order_date"))).alias(
            "busiest_date"
        ),
    )
    return g.select(
        "rider_id",
        "active_days",
        F.col("total_orders").cast("bigint").alias("total_orders"),
        "max_daily_orders",
        "busiest_date",
        ratio_half_up("total_orders", "active_days", 2, "decimal(12,2)").alias("avg_daily_orders"),
    )


def cancellation_hotspots(fact: DataFrame, min_orders: int = 20) -> DataFrame:
    g = (
        fact.filter(F.col("restaurant_id").isNotNull())
        .groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            _true_count("is_cancelled").alias("cancelled"),
            _true_count("is_failed").alias("failed"),
        )
        .filter(F.col("orders") >= min_orders)
    )
    return g.select(
        "restaurant_id",
        "orders",
        "cancelled",
        "failed",
        pct_half_up("cancelled", "orders").alias("cancel_rate_pct"),
        pct_half_up("failed", "orders").alias("fail_rate_pct"),
    )


def lapsed_customers(
    dim_customer: DataFrame, cfg: PipelineConfig = PipelineConfig(), min_orders: int = 3, days: int = 90
) -> DataFrame:
    since = F.datediff(as_of_date(cfg.as_of), F.col("last_order_date")).cast("int")
    return dim_customer.select(
        "customer_id",
        "customer_name",
        "total_orders",
        "lifetime_value",
        "last_order_date",
        since.alias("days_since_last"),
    ).filter((F.col("total_orders") >= min_orders) & (F.col("days_since_last") > days))


def rider_base_city_share(fact: DataFrame, riders: DataFrame) -> DataFrame:
    """Per rider with deliveries: orders, orders in the rider's base city
    (clean order city equal to the master city ignoring case and outer
    spaces) and their share in percent.  A repeated master key counts with
    its smallest base city; riders missing from the master are left out."""
    base = (
        riders.filter(F.col("rider_id").isNotNull())
        .groupBy("rider_id")
        .agg(F.min("city").alias("base_city"))
    )
    same = F.upper(F.trim(F.col("city"))) == F.upper(F.trim(F.col("base_city")))
    per_city = fact.groupBy("rider_id", "city").agg(F.count(F.lit(1)).alias("_n"))
    home = (
        per_city.join(base, "rider_id")
        .groupBy("rider_id", "base_city")
        .agg(
            F.sum("_n").alias("orders"),
            F.coalesce(F.sum(F.when(same, F.col("_n"))), F.lit(0)).cast("bigint").alias("base_city_orders"),
        )
    )
    return home.select(
        "rider_id",
        "base_city",
        "orders",
        "base_city_orders",
        pct_half_up("base_city_orders", "orders").alias("base_city_pct"),
    )
