"""Physical-plan properties the jobs rely on at scale, and invariants that
must hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderhouse import jobs
from orderhouse.config import PipelineConfig
from orderhouse.plans import gold, silver
from orderhouse.sources import tables
from orderhouse.sources.store import Warehouse
from tests.compare import rows_of_spark

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "FlatMapGroupsInPandasWithState")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs._clean(spark, small_dir))
    before_shuffle = plan.split("Exchange hashpartitioning(order_id")[1]
    assert "WindowGroupLimit" in before_shuffle


def test_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs._clean(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for f in ("IsNotNull(customer_id)", "IsNotNull(rider_id)", "IsNotNull(restaurant_id)",
              "IsNotNull(order_datetime)", "LessThanOrEqual(order_datetime"):
        assert f in plan, f


def test_fact_over_published_silver_has_no_shuffle(spark, small_dir):
    clean = jobs.clean_orders(spark, small_dir)
    fact = gold.fct_delivery(clean)
    fact.write.format("noop").mode("overwrite").save()
    assert "Exchange" not in _plan(fact)


def test_fact_is_published_where_silver_lies(spark, small_dir, monkeypatch):
    moved, write = [], Warehouse._write_partitions

    def noted(self, df, path, partition_by, in_place=False):
        if "/fct_delivery/" in path:
            moved.append(not in_place or "Exchange" in _plan(df))
        write(self, df, path, partition_by, in_place)

    monkeypatch.setattr(Warehouse, "_write_partitions", noted)
    jobs.refresh_warehouse(spark, small_dir)
    jobs.incremental_gold_refresh(spark, small_dir)
    assert len(moved) >= 2 and not any(moved)


def test_tallies_are_written_where_they_were_counted(spark, small_dir, monkeypatch):
    dealt, write = [], Warehouse._write_partitions

    def noted(self, df, path, partition_by, in_place=False):
        if "/order_tallies/" in path:
            dealt.append(not in_place)
        write(self, df, path, partition_by, in_place)

    monkeypatch.setattr(Warehouse, "_write_partitions", noted)
    jobs.corrected_restaurant_summary(spark, small_dir)
    assert dealt == [False]


def test_scans_read_only_needed_columns(spark, small_dir):
    df = jobs.trim_text(spark, small_dir)
    plan = _plan(df)
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "customer_rating" not in scan and "order_total" not in scan
    assert "cuisine_type" in scan


@pytest.mark.parametrize("name", [
    "clean_orders", "dim_customer", "dim_rider", "dim_restaurant", "rejected_orders",
    "customer_rfm_scores", "customer_order_gaps", "dedup_rank", "merge_order_updates",
    "top_restaurants_per_city", "approx_distinct_customers", "sample_orders_by_city",
])
def test_no_python_in_tasks(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), name


def test_invariants(spark, data_dir):
    clean = jobs._clean(spark, data_dir)
    n = clean.count()
    assert clean.select(F.coalesce("order_id", F.lit("\u0000")).alias("k")).distinct().count() == n
    assert jobs._fact(spark, data_dir).count() == n
    for dim, master in (("_dim_customer", "customers"), ("_dim_rider", "riders"),
                        ("_dim_restaurant", "restaurants")):
        assert getattr(jobs, dim)(spark, data_dir).count() == tables.read_source(spark, data_dir, master).count()
    dr = jobs._dim_rider(spark, data_dir)
    over = dr.filter(
        F.col("successful_deliveries") + F.col("failed_deliveries") + F.col("cancelled_deliveries")
        > F.col("total_deliveries")
    )
    assert over.count() == 0
    assert dr.filter((F.col("success_rate_pct") < 0) | (F.col("success_rate_pct") > 100)).count() == 0


def test_results_ignore_the_session_time_zone(spark, small_dir):
    before = rows_of_spark(gold.fct_delivery(silver.clean_orders(tables.orders(spark, small_dir))))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = rows_of_spark(gold.fct_delivery(silver.clean_orders(tables.orders(spark, small_dir))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert after == before


def test_results_ignore_partitioning(spark, small_dir):
    cfg = PipelineConfig()
    orders = tables.orders(spark, small_dir)
    a = gold.dim_customer(tables.customers(spark, small_dir), silver.clean_orders(orders.repartition(7), cfg))
    b = gold.dim_customer(tables.customers(spark, small_dir), silver.clean_orders(orders.repartition(2), cfg))
    assert rows_of_spark(a) == rows_of_spark(b)


def test_top_k_limits_each_city_before_the_shuffle(spark, small_dir):
    df = jobs.top_restaurants_per_city(spark, small_dir)
    df.write.format("noop").mode("overwrite").save()
    before_shuffle = _plan(df).split("Exchange hashpartitioning(city")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_similar_restaurants_are_ranked_without_joining_their_pairs_again(spark, small_dir):
    ranking = _plan(jobs.also_ordered_restaurants(spark, small_dir)).split("Window [")[1]
    assert "Join" not in ranking.split("HashAggregate")[0]
