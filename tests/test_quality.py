"""Data-quality reports against DuckDB, and the quarantine's laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderhouse import jobs
from orderhouse.operators import quality_sql
from tests.compare import assert_same, duck

CASES = [
    ("fault_profile", jobs.fault_profile, quality_sql.FAULT_PROFILE_SQL),
    ("rejected_orders", jobs.rejected_orders, quality_sql.REJECTED_ORDERS_SQL),
    ("unknown_categories", jobs.unknown_categories, quality_sql.UNKNOWN_CATEGORIES_SQL),
    ("orphan_fact_keys", jobs.orphan_fact_keys, quality_sql.ORPHAN_FACT_KEYS_SQL),
    ("duplicate_master_keys", jobs.duplicate_master_keys, quality_sql.DUPLICATE_MASTER_KEYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_quality_matches_sql(spark, data_dir, name, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_rejected_plus_clean_is_raw(spark, data_dir):
    raw = jobs.require_keys(spark, data_dir).sparkSession.read.parquet(
        f"{data_dir}/delivery_orders.parquet"
    )
    rejected = jobs.rejected_orders(spark, data_dir)
    clean = jobs.clean_orders(spark, data_dir)
    assert rejected.count() + clean.count() == raw.count()
    reasons = {r[0] for r in rejected.select("reject_reason").distinct().collect()}
    assert reasons <= {"missing_key", "bad_time", "superseded"}


def test_fault_profile_has_every_check(spark, data_dir):
    checks = [r.check for r in jobs.fault_profile(spark, data_dir).collect()]
    assert sorted(checks) == sorted(
        [
            "null_customer", "null_rider", "null_restaurant", "blank_key", "padded_key",
            "missing_time", "future_time", "bad_item_count", "bad_total", "bad_fee",
            "invalid_city", "bad_rating", "repeated_order_id", "exact_repeat",
        ]
    )
    assert jobs.fault_profile(spark, data_dir).filter(F.col("rows") < 0).count() == 0
