"""Runnable jobs: each takes a SparkSession and the folder holding the source
Parquet files and returns its result as a DataFrame.

Jobs that publish tables (silver, gold, raw, bronze, quarantine) write them
through ``orderhouse.sources.store.Warehouse`` and return the published rows.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.config import PipelineConfig
from orderhouse.functions.calendar import calendar_columns
from orderhouse.ml import customer_value, delivery_time, models
from orderhouse.operators import approx, cleaning, dedup, profiles, quality, similar, synth, tallies
from orderhouse.plans import customers, deliveries, gold, marts, reports, sharing, silver, updates, warehouse
from orderhouse.schemas import CLEAN_ORDERS_DDL
from orderhouse.sources import csv_io, tables
from orderhouse.sources.store import Warehouse, checkpoint_root
from orderhouse.streaming import order_streams

CFG = PipelineConfig()


# -- building blocks ------------------------------------------------------------

def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clean_orders(tables.orders(spark, data_dir), CFG)


def _fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.fct_delivery(_clean(spark, data_dir), CFG)


def _dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_customer(tables.customers(spark, data_dir), _clean(spark, data_dir), CFG)


def _dim_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_rider(tables.riders(spark, data_dir), _clean(spark, data_dir), CFG)


def _dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_restaurant(tables.restaurants(spark, data_dir), _clean(spark, data_dir), CFG)


# -- cleaning steps ---------------------------------------------------------------

def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.require_keys(tables.orders(spark, data_dir))


def reject_future(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.reject_future(tables.orders(spark, data_dir), CFG.as_of)


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.normalize_keys(tables.orders(spark, data_dir))


def city_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.city_allow_list(tables.orders(spark, data_dir), CFG.cities)


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trim_text(tables.orders(spark, data_dir))


def clamp_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clamp_measures(tables.orders(spark, data_dir))


def validate_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate_rating(tables.orders(spark, data_dir))


def keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.keep_latest(silver.valid_orders(tables.orders(spark, data_dir), CFG))


def dedup_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dedup_rank(silver.valid_orders(tables.orders(spark, data_dir), CFG))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = tables.orders(spark, data_dir).select("order_datetime").filter(
        F.col("order_datetime").isNotNull()
    ).distinct()
    cols = calendar_columns("order_datetime")
    return ts.select("order_datetime", *[c.alias(n) for n, c in cols.items()])


# -- silver and gold -----------------------------------------------------------------

def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver clean orders and publish them as ``silver.clean_orders``."""
    return Warehouse(spark).publish_table(
        _clean(spark, data_dir), "silver", "clean_orders", warehouse.MONTH_PARTITION
    )


def fct_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).publish_table(
        _fact(spark, data_dir), "gold", "fct_delivery", warehouse.MONTH_PARTITION
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).publish_table(_dim_customer(spark, data_dir), "gold", "dim_customer")


def dim_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).publish_table(_dim_rider(spark, data_dir), "gold", "dim_rider")


def dim_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark).publish_table(
        _dim_restaurant(spark, data_dir), "gold", "dim_restaurant"
    )


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.customer_summary(_clean(spark, data_dir))


def rider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.rider_summary(_clean(spark, data_dir))


def restaurant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.restaurant_summary(_clean(spark, data_dir))


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fact(spark, data_dir)
    return f.groupBy("delivery_status", "is_delivered", "is_cancelled", "is_failed").agg(
        F.count(F.lit(1)).alias("orders")
    )


def time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fact(spark, data_dir)
    return f.groupBy("order_hour", "time_of_day_segment").agg(F.count(F.lit(1)).alias("orders"))


# -- reports ---------------------------------------------------------------------------

def daily_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_city_kpis(_fact(spark, data_dir))


def monthly_cuisine_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cuisine_revenue(_fact(spark, data_dir))


def peak_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.peak_hour_heatmap(_fact(spark, data_dir))


def time_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.time_segment_mix(_fact(spark, data_dir))


def payment_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_mix_by_city(_fact(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_vs_weekday(_fact(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_summary(_dim_customer(spark, data_dir))


def rider_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rider_tier_summary(_dim_rider(spark, data_dir))


def restaurant_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.restaurant_tier_summary(_dim_restaurant(spark, data_dir))


def top_restaurants_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_restaurants_per_city(_fact(spark, data_dir))


def top_riders_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_riders_per_city(_fact(spark, data_dir))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.signup_cohort_activity(_fact(spark, data_dir), tables.customers(spark, data_dir))


def customer_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_order_gaps(_fact(spark, data_dir))


def restaurant_running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.restaurant_running_revenue(_fact(spark, data_dir))


def high_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_value_share(_fact(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_rollup(_fact(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rating_distribution(_fact(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_rfm_scores(_fact(spark, data_dir), CFG)


def rider_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rider_daily_load(_fact(spark, data_dir))


def cancellation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellation_hotspots(_fact(spark, data_dir))


def lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.lapsed_customers(_dim_customer(spark, data_dir), CFG)


# -- analysts' tables ---------------------------------------------------------------------

def order_wide_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact with its customers', riders' and restaurants' names and
    tiers as ``gold.order_wide_mart``.  The clean orders are stored once and
    read by the fact and the three dimensions."""
    checkpoint_root(spark)
    clean = _clean(spark, data_dir).checkpoint()
    wide = marts.order_wide_mart(
        gold.fct_delivery(clean, CFG),
        gold.dim_customer(tables.customers(spark, data_dir), clean, CFG),
        gold.dim_rider(tables.riders(spark, data_dir), clean, CFG),
        gold.dim_restaurant(tables.restaurants(spark, data_dir), clean, CFG),
    )
    return Warehouse(spark).publish_table(wide, "gold", "order_wide_mart")


def customer_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish customers' segments over time as ``gold.customer_segment_history``."""
    history = marts.customer_segment_history(_clean(spark, data_dir), CFG)
    return Warehouse(spark).publish_table(history, "gold", "customer_segment_history")


def restaurant_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.restaurant_repeat_rate(_fact(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.linked_customer_accounts(tables.customers(spark, data_dir))


def customer_state_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.state_at_order(_clean(spark, data_dir), CFG)


def cancelled_then_reordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.after_cancellation(_fact(spark, data_dir))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily customer summaries as ``gold.daily_customer_sketches`` and
    answer daily, weekly and monthly active customers from them."""
    daily = customers.daily_customer_sketches(_clean(spark, data_dir))
    return customers.active_customers(Warehouse(spark).publish_table(daily, "gold", "daily_customer_sketches"))


def also_ordered_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten restaurants that share the largest part of each restaurant's customers."""
    return similar.most_similar(_clean(spark, data_dir), "restaurant_id", "customer_id").select(
        F.col("item").alias("restaurant_id"), F.col("other").alias("other_restaurant_id"),
        F.col("shared").alias("shared_customers"), "similarity", "position",
    )


# -- data quality -------------------------------------------------------------------------

def fault_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fault_profile(tables.orders(spark, data_dir), CFG.as_of, CFG.cities)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw orders that do not reach silver, published as
    ``quarantine.rejected_orders``."""
    rejected = quality.rejected_orders(tables.orders(spark, data_dir), CFG.as_of)
    return Warehouse(spark).publish_table(rejected, "quarantine", "rejected_orders")


def unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_categories(tables.orders(spark, data_dir))


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_fact_keys(
        _clean(spark, data_dir),
        tables.customers(spark, data_dir),
        tables.riders(spark, data_dir),
        tables.restaurants(spark, data_dir),
    )


def duplicate_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_master_keys(
        tables.customers(spark, data_dir),
        tables.riders(spark, data_dir),
        tables.restaurants(spark, data_dir),
    )


# -- warehouse layers -----------------------------------------------------------------------

def load_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.load_raw_sources(spark, data_dir)


def bronze_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.bronze_views(spark, data_dir)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.refresh(spark, data_dir, CFG)


def backfill_warehouse(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2024-07-01 00:00:00",
    cities: tuple[str, ...] = ("Manila", "Quezon City", "Cebu"),
) -> DataFrame:
    """Rebuild every layer as of an earlier clock, for the given cities, and
    return the fact rows."""
    wh = Warehouse(spark)
    warehouse.refresh(spark, data_dir, PipelineConfig(as_of=as_of, cities=cities), wh)
    return wh.table("gold", "fct_delivery").select(*_fact(spark, data_dir).columns)


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = tables.trips(spark, data_dir)
    return deliveries.punctuality(_fact(spark, data_dir), trips)


def peak_couriers_on_road(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.peak_couriers(_fact(spark, data_dir), tables.trips(spark, data_dir))


def courier_shift_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = tables.trips(spark, data_dir)
    return deliveries.shift_utilisation(spark.read.parquet(f"{data_dir}/rider_shifts.parquet"), trips)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.reconciliation(spark, data_dir, CFG)


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export clean orders as CSV under the warehouse's export folder and read
    them back with the clean-order schema."""
    wh = Warehouse(spark)
    path = wh.new_version_path("exports", "clean_orders_csv")
    csv_io.write_csv(_clean(spark, data_dir), path)
    return csv_io.read_csv(spark, path, CLEAN_ORDERS_DDL)


# -- correction extract -------------------------------------------------------------------------

def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the correction extract into the published silver and return it
    (clean orders plus the winning row's ``extracted_at``)."""
    return warehouse.merge_extract(spark, data_dir, CFG)


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.late_update_report(
        tables.order_updates(spark, data_dir), tables.orders(spark, data_dir)
    )


def restaurant_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.restated_months(_clean(spark, data_dir), tables.order_updates(spark, data_dir), CFG)


def pseudonymised_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and the customer and rider dimensions without people in them,
    in the layer ``shared``; returns the fact.

    The secret is the setting ``orderhouse.pseudonym.secret``.  Without it, every run
    draws one of its own, so pseudonyms of two runs don't match.
    """
    secret = spark.conf.get("orderhouse.pseudonym.secret", None) or secrets.token_hex(32)
    checkpoint_root(spark)
    clean, wh = _clean(spark, data_dir).checkpoint(), Warehouse(spark)
    dims = {
        "dim_customer": gold.dim_customer(tables.customers(spark, data_dir), clean, CFG),
        "dim_rider": gold.dim_rider(tables.riders(spark, data_dir), clean, CFG),
    }
    for name, dim in dims.items():
        wh.publish_table(sharing.pseudonymised(dim, secret), "shared", name)
    return wh.publish_table(sharing.pseudonymised(gold.fct_delivery(clean, CFG), secret), "shared", "fct_delivery")


def incremental_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction extract to the published warehouse: silver and the
    fact are rewritten only in the order months it touches, and each dimension
    only in the rows of changed keys.  Returns the refreshed customer dimension."""
    return warehouse.apply_folder(spark, data_dir, CFG)["dim_customer"]


def corrected_restaurant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the correction extract to silver, count the orders of the months that it
    changes again, and return the summaries of all restaurants from all months' counts."""
    wh = Warehouse(spark)
    warehouse.merge_extract(spark, data_dir, CFG, wh)
    return tallies.restaurant_summary(warehouse.refresh_tallies(wh))


# -- streams -------------------------------------------------------------------------------------------

def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ``silver.clean_orders`` up to date with the streamed orders."""
    return order_streams.keep_silver_current(spark, data_dir, Warehouse(spark), CFG)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ``quarantine.rejected_orders`` up to date with the streamed orders."""
    return order_streams.quarantine_stream(spark, data_dir, CFG, wh=Warehouse(spark))


def stream_city_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_streams.city_hourly_stream(spark, data_dir, CFG)


def stream_restaurant_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_streams.restaurant_metrics_stream(spark, data_dir, CFG)


def stream_order_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ``silver.clean_orders`` up to date with the streamed corrections."""
    merged = order_streams.order_updates_merge_stream(spark, data_dir, CFG)
    return Warehouse(spark).publish_table(merged, "silver", "clean_orders", warehouse.MONTH_PARTITION)


def stream_late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ``gold.late_deliveries`` up to date with the streamed orders and trips."""
    late = order_streams.late_deliveries_stream(spark, data_dir, CFG)
    return Warehouse(spark).publish_table(late, "gold", "late_deliveries")


def stream_ordering_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring ``gold.ordering_sessions`` up to date with the streamed orders."""
    found = order_streams.ordering_sessions_stream(spark, data_dir, CFG)
    return Warehouse(spark).publish_table(found, "gold", "ordering_sessions")


# -- approximate answers and samples ---------------------------------------------------------------

def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers(_clean(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_clean(spark, data_dir))


def approx_heavy_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_restaurants(_clean(spark, data_dir))


def sample_orders_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sample_by_city(_clean(spark, data_dir), 0.01, seed=42)


# -- synthetic data ---------------------------------------------------------------------------------

def synth_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many synthetic orders as the order extract holds, referencing the
    given master tables."""
    n = tables.orders(spark, data_dir).count()
    return synth.synth_orders(
        spark,
        tables.customers(spark, data_dir),
        tables.riders(spark, data_dir),
        tables.restaurants(spark, data_dir),
        n,
        seed=42,
        as_of=CFG.as_of,
    )


def inject_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    return synth.inject_faults(tables.orders(spark, data_dir), 0.08, seed=42, as_of=CFG.as_of)


# -- models ----------------------------------------------------------------------------------------------

def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.customer_value_clusters(_fact(spark, data_dir), tables.customers(spark, data_dir), CFG.as_of)


def delivery_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.delivery_failure_model(
        _fact(spark, data_dir), tables.riders(spark, data_dir), tables.restaurants(spark, data_dir)
    )


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions, _ = models.rating_prediction(
        _fact(spark, data_dir), tables.riders(spark, data_dir), tables.restaurants(spark, data_dir)
    )
    return predictions


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.daily_demand_forecast(spark, _fact(spark, data_dir), CFG.as_of)


def delivery_time_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated delivery times of the orders of the clock's last month."""
    return delivery_time.delivery_time_estimates(
        _fact(spark, data_dir), tables.trips(spark, data_dir), since="2024-12-01 00:00:00"
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every customer known on the first of October was expected to spend until
    the clock, and what they did spend."""
    now = "2024-10-01 00:00:00"
    history = silver.clean_orders(tables.orders(spark, data_dir), PipelineConfig(as_of=now))
    later = _clean(spark, data_dir).where(F.col("order_datetime") > F.lit(now).cast("timestamp_ntz"))
    spent = later.groupBy("customer_id").agg(F.sum("grand_total").cast("decimal(29,4)").alias("actual_value"))
    estimates = customer_value.customer_value_estimates(history, now, before="2024-07-01 00:00:00")
    actual = F.coalesce("actual_value", F.lit(0).cast("decimal(29,4)")).alias("actual_value")
    return estimates.join(spent, "customer_id", "left").select("customer_id", "estimated_value", actual)


def synth_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic master rows of every kind, as many of each as the given
    master table holds, stacked as (kind, key, name, city, attribute)."""
    parts = []
    for kind, key, name, attr in (
        ("customers", "customer_id", "customer_name", "phone"),
        ("riders", "rider_id", "rider_name", "vehicle"),
        ("restaurants", "restaurant_id", "restaurant_name", "cuisine_type"),
    ):
        n = tables.read_source(spark, data_dir, kind).count()
        df = synth.synth_entities(spark, kind, n, seed=42, as_of=CFG.as_of)
        parts.append(
            df.select(
                F.lit(kind).alias("kind"),
                F.col(key).alias("key"),
                F.col(name).alias("name"),
                "city",
                F.col(attr).alias("attribute"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def rider_base_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.rider_base_city_share(_fact(spark, data_dir), tables.riders(spark, data_dir))
