"""Approximate answers against exact brute force, sampling and synthetic
data against their stated laws."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from orderhouse import jobs
from orderhouse.operators import approx
from tests.compare import rows_of_spark


def test_approx_distinct_within_bound(spark, data_dir):
    est = {r.restaurant_id: r.approx_unique_customers for r in jobs.approx_distinct_customers(spark, data_dir).collect()}
    exact = {r.restaurant_id: r.unique_customers for r in jobs.restaurant_summary(spark, data_dir).collect()
             if r.restaurant_id is not None}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= max(2, 0.05 * v), (k, est[k], v)


def test_small_restaurants_have_small_exact_sketches(spark):
    visits = spark.range(36_000).selectExpr("cast(id % 3000 as string) as restaurant_id", "cast(id as string) as customer_id")
    counted = approx.approx_distinct_customers(visits)
    assert counted.where("orders = 12 and approx_unique_customers = 12").count() == 3000


def test_quantiles_rank_condition(spark, data_dir):
    got = {r.city: r for r in jobs.approx_order_value_quantiles(spark, data_dir).collect()}
    values = {}
    for r in jobs._clean(spark, data_dir).select("city", "grand_total").collect():
        values.setdefault(r.city, []).append(r.grand_total)
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        row = got[city]
        assert row.orders == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (city, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (city, q)


def test_heavy_restaurants_against_exact(spark, data_dir):
    clean = jobs._clean(spark, data_dir).filter(F.col("restaurant_id").isNotNull())
    counts = Counter(r.restaurant_id for r in clean.select("restaurant_id").collect())
    n = sum(counts.values())
    got = {r.restaurant_id: r.est_orders for r in jobs.approx_heavy_restaurants(spark, data_dir).collect()}
    for rid, c in counts.items():
        if c >= 0.01 * n:
            assert rid in got
        if c < 0.009 * n:
            assert rid not in got
    for rid, est in got.items():
        assert abs(est - counts[rid]) <= 0.001 * n
    assert "REST0001" in got


def test_sample_is_partition_free_and_sized(spark, data_dir):
    clean = jobs._clean(spark, data_dir)
    a = approx.sample_by_city(clean.repartition(3), 0.01, seed=42)
    b = approx.sample_by_city(clean.repartition(11), 0.01, seed=42)
    assert rows_of_spark(a) == rows_of_spark(b)
    assert a.count() == a.select("order_id").distinct().count()
    per_city = Counter(r.city for r in clean.select("city").collect())
    got = Counter(r.city for r in a.collect())
    for city, n in per_city.items():
        assert abs(got.get(city, 0) - 0.01 * n) <= 4 + 5 * math.sqrt(0.0099 * n), city
    joined = a.join(clean.select("order_id", "city", "order_datetime", "grand_total"),
                    ["order_id", "city", "order_datetime", "grand_total"])
    assert joined.count() == a.count()
