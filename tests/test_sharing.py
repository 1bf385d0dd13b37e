"""Restated months, pseudonyms and value forecasts."""

from __future__ import annotations

import hashlib
import hmac
import statistics
from collections import defaultdict

from orderhouse import jobs


def _months(rows):
    found = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        if r.restaurant_id is not None:
            month = found[r.restaurant_id, r.order_month]
            month[0] += 1
            month[1] += r.delivery_status == "Delivered"
            month[2] += r.grand_total
    return found


def test_pseudonyms(spark, small_dir):
    spark.conf.set("orderhouse.pseudonym.secret", secret := "made up for this test")
    try:
        shared = jobs.pseudonymised_warehouse(spark, small_dir)
        fact = jobs._fact(spark, small_dir)
        assert shared.columns == fact.columns
        name = lambda v: None if v is None else hmac.new(secret.encode(), v.encode(), hashlib.sha256).hexdigest()
        got = {r.order_id: r for r in shared.collect()}
        for r in fact.collect():
            assert got[r.order_id].asDict() == r.asDict() | {"customer_id": name(r.customer_id), "rider_id": name(r.rider_id)}
        for table, personal in (("dim_customer", {"customer_name", "phone"}), ("dim_rider", {"rider_name"})):
            dim = spark.table(f"shared.{table}")
            assert not personal & set(dim.columns)
            assert dim.join(shared, table.replace("dim_", "") + "_id", "left_semi").count() > 0
    finally:
        spark.conf.unset("orderhouse.pseudonym.secret")


def test_value_forecast_beats_the_mean(spark, data_dir):
    rows = jobs.customer_value_forecast(spark, data_dir).collect()
    actual = [float(r.actual_value) for r in rows]
    mean = statistics.fmean(actual)
    error = sum((r.estimated_value - a) ** 2 for r, a in zip(rows, actual)) ** 0.5
    assert len(rows) >= 500 and all(r.estimated_value >= 0 for r in rows)
    assert error <= 0.75 * sum((a - mean) ** 2 for a in actual) ** 0.5
