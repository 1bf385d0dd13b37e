"""The core jobs on the sample full of NULLs, repeated rows and repeated
keys, against their DuckDB statements."""

from __future__ import annotations

import pytest

from orderhouse import jobs
from orderhouse.operators import dedup_sql, quality_sql
from orderhouse.plans import gold_sql, marts_sql, reports_sql, silver_sql, updates_sql
from tests.compare import assert_same, duck

CASES = [
    ("keep_latest", jobs.keep_latest, dedup_sql.KEEP_LATEST_SQL),
    ("dedup_rank", jobs.dedup_rank, dedup_sql.DEDUP_RANK_SQL),
    ("clean_orders", jobs.clean_orders, silver_sql.CLEAN_ORDERS_SQL),
    ("fct_delivery", jobs.fct_delivery, gold_sql.FCT_DELIVERY_SQL),
    ("dim_customer", jobs.dim_customer, gold_sql.DIM_CUSTOMER_SQL),
    ("dim_rider", jobs.dim_rider, gold_sql.DIM_RIDER_SQL),
    ("dim_restaurant", jobs.dim_restaurant, gold_sql.DIM_RESTAURANT_SQL),
    ("rejected_orders", jobs.rejected_orders, quality_sql.REJECTED_ORDERS_SQL),
    ("fault_profile", jobs.fault_profile, quality_sql.FAULT_PROFILE_SQL),
    ("duplicate_master_keys", jobs.duplicate_master_keys, quality_sql.DUPLICATE_MASTER_KEYS_SQL),
    ("merge_order_updates", jobs.merge_order_updates, updates_sql.MERGE_ORDER_UPDATES_SQL),
    ("customer_rfm_scores", jobs.customer_rfm_scores, reports_sql.CUSTOMER_RFM_SCORES_SQL),
    ("customer_order_gaps", jobs.customer_order_gaps, reports_sql.CUSTOMER_ORDER_GAPS_SQL),
    ("order_wide_mart", jobs.order_wide_mart, marts_sql.ORDER_WIDE_MART_SQL),
    ("customer_segment_history", jobs.customer_segment_history, marts_sql.CUSTOMER_SEGMENT_HISTORY_SQL),
    ("linked_customer_accounts", jobs.linked_customer_accounts, marts_sql.LINKED_CUSTOMER_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_matches_sql(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
