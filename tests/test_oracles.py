"""Every job with a DuckDB statement must return exactly its rows, as a
multiset, at the sf0.01 sample."""

from __future__ import annotations

import pytest

from orderhouse import jobs
from orderhouse.operators import cleaning_sql, dedup_sql
from orderhouse.plans import gold_sql, marts_sql, reports_sql, silver_sql
from tests.compare import assert_same, duck

CASES = [
    ("require_keys", jobs.require_keys, cleaning_sql.REQUIRE_KEYS_SQL),
    ("reject_future", jobs.reject_future, cleaning_sql.REJECT_FUTURE_SQL),
    ("normalize_keys", jobs.normalize_keys, cleaning_sql.NORMALIZE_KEYS_SQL),
    ("city_allow_list", jobs.city_allow_list, cleaning_sql.CITY_ALLOW_LIST_SQL),
    ("trim_text", jobs.trim_text, cleaning_sql.TRIM_TEXT_SQL),
    ("clamp_measures", jobs.clamp_measures, cleaning_sql.CLAMP_MEASURES_SQL),
    ("validate_rating", jobs.validate_rating, cleaning_sql.VALIDATE_RATING_SQL),
    ("dedup_rank", jobs.dedup_rank, dedup_sql.DEDUP_RANK_SQL),
    ("keep_latest", jobs.keep_latest, dedup_sql.KEEP_LATEST_SQL),
    ("calendar_parts", jobs.calendar_parts, silver_sql.CALENDAR_PARTS_SQL),
    ("clean_orders", jobs.clean_orders, silver_sql.CLEAN_ORDERS_SQL),
    ("fct_delivery", jobs.fct_delivery, gold_sql.FCT_DELIVERY_SQL),
    ("dim_customer", jobs.dim_customer, gold_sql.DIM_CUSTOMER_SQL),
    ("dim_rider", jobs.dim_rider, gold_sql.DIM_RIDER_SQL),
    ("dim_restaurant", jobs.dim_restaurant, gold_sql.DIM_RESTAURANT_SQL),
    ("customer_summary", jobs.customer_summary, gold_sql.CUSTOMER_SUMMARY_SQL),
    ("rider_summary", jobs.rider_summary, gold_sql.RIDER_SUMMARY_SQL),
    ("restaurant_summary", jobs.restaurant_summary, gold_sql.RESTAURANT_SUMMARY_SQL),
    ("status_flags", jobs.status_flags, gold_sql.STATUS_FLAGS_SQL),
    ("time_segments", jobs.time_segments, gold_sql.TIME_SEGMENTS_SQL),
    ("daily_city_kpis", jobs.daily_city_kpis, reports_sql.DAILY_CITY_KPIS_SQL),
    ("monthly_cuisine_revenue", jobs.monthly_cuisine_revenue, reports_sql.MONTHLY_CUISINE_REVENUE_SQL),
    ("peak_hour_heatmap", jobs.peak_hour_heatmap, reports_sql.PEAK_HOUR_HEATMAP_SQL),
    ("time_segment_mix", jobs.time_segment_mix, reports_sql.TIME_SEGMENT_MIX_SQL),
    ("payment_mix_by_city", jobs.payment_mix_by_city, reports_sql.PAYMENT_MIX_BY_CITY_SQL),
    ("weekend_vs_weekday", jobs.weekend_vs_weekday, reports_sql.WEEKEND_VS_WEEKDAY_SQL),
    ("segment_summary", jobs.segment_summary, reports_sql.SEGMENT_SUMMARY_SQL),
    ("rider_tier_summary", jobs.rider_tier_summary, reports_sql.RIDER_TIER_SUMMARY_SQL),
    ("restaurant_tier_summary", jobs.restaurant_tier_summary, reports_sql.RESTAURANT_TIER_SUMMARY_SQL),
    ("top_restaurants_per_city", jobs.top_restaurants_per_city, reports_sql.TOP_RESTAURANTS_PER_CITY_SQL),
    ("top_riders_per_city", jobs.top_riders_per_city, reports_sql.TOP_RIDERS_PER_CITY_SQL),
    ("signup_cohort_activity", jobs.signup_cohort_activity, reports_sql.SIGNUP_COHORT_ACTIVITY_SQL),
    ("customer_order_gaps", jobs.customer_order_gaps, reports_sql.CUSTOMER_ORDER_GAPS_SQL),
    ("restaurant_running_revenue", jobs.restaurant_running_revenue, reports_sql.RESTAURANT_RUNNING_REVENUE_SQL),
    ("high_value_share", jobs.high_value_share, reports_sql.HIGH_VALUE_SHARE_SQL),
    ("revenue_rollup", jobs.revenue_rollup, reports_sql.REVENUE_ROLLUP_SQL),
    ("rating_distribution", jobs.rating_distribution, reports_sql.RATING_DISTRIBUTION_SQL),
    ("customer_rfm_scores", jobs.customer_rfm_scores, reports_sql.CUSTOMER_RFM_SCORES_SQL),
    ("rider_daily_load", jobs.rider_daily_load, reports_sql.RIDER_DAILY_LOAD_SQL),
    ("cancellation_hotspots", jobs.cancellation_hotspots, reports_sql.CANCELLATION_HOTSPOTS_SQL),
    ("lapsed_customers", jobs.lapsed_customers, reports_sql.LAPSED_CUSTOMERS_SQL),
    ("rider_base_city_share", jobs.rider_base_city_share, reports_sql.RIDER_BASE_CITY_SHARE_SQL),
    ("order_wide_mart", jobs.order_wide_mart, marts_sql.ORDER_WIDE_MART_SQL),
    ("customer_segment_history", jobs.customer_segment_history, marts_sql.CUSTOMER_SEGMENT_HISTORY_SQL),
    ("restaurant_repeat_rate", jobs.restaurant_repeat_rate, marts_sql.RESTAURANT_REPEAT_RATE_SQL),
    ("linked_customer_accounts", jobs.linked_customer_accounts, marts_sql.LINKED_CUSTOMER_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)
