"""Correction extract: merge laws, the late-update report and the
incremental gold refresh."""

from __future__ import annotations

from orderhouse import jobs
from orderhouse.config import PipelineConfig
from orderhouse.plans import gold
from orderhouse.plans import updates_sql
from orderhouse.sources import tables
from orderhouse.sources.store import Warehouse
from tests.compare import assert_same, duck, rows_of_spark

CFG = PipelineConfig()


def test_merge_matches_sql(spark, data_dir):
    assert_same(jobs.merge_order_updates(spark, data_dir), duck(data_dir),
                updates_sql.MERGE_ORDER_UPDATES_SQL)


def test_late_update_report_matches_sql(spark, data_dir):
    assert_same(jobs.late_update_report(spark, data_dir), duck(data_dir),
                updates_sql.LATE_UPDATE_REPORT_SQL)


def test_incremental_refresh_equals_rebuild(spark, small_dir):
    got = jobs.incremental_gold_refresh(spark, small_dir)
    wh = Warehouse(spark)
    merged = wh.table("silver", "clean_orders")
    full = gold.dim_customer(tables.customers(spark, small_dir), merged, CFG)
    assert rows_of_spark(got) == rows_of_spark(full)
    for name, build, master in (
        ("dim_rider", gold.dim_rider, tables.riders(spark, small_dir)),
        ("dim_restaurant", gold.dim_restaurant, tables.restaurants(spark, small_dir)),
    ):
        assert rows_of_spark(wh.table("gold", name)) == rows_of_spark(build(master, merged, CFG))
    fact = gold.fct_delivery(merged.drop("extracted_at"), CFG)
    published = wh.table("gold", "fct_delivery").select(*fact.columns)
    assert rows_of_spark(published) == rows_of_spark(fact)


def test_apply_extract_rewrites_only_touched_months(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from orderhouse.plans import warehouse

    wh = Warehouse(spark, root=f"{scratch}/wh-months")
    warehouse.refresh(spark, small_dir, CFG, wh)
    before = wh.partition_locations(wh.version("silver", "clean_orders"))
    extract = tables.order_updates(spark, small_dir)
    # Only the corrections of one month of order times.
    one_month = extract.filter(F.month("order_datetime") == 3)
    warehouse.apply_extract(wh, one_month, CFG)
    after = wh.partition_locations(wh.version("silver", "clean_orders"))
    moved = {m for m in after if after[m] != before.get(m)}
    assert moved and len(moved) < len(before)
    assert all(after[m] == loc for m, loc in before.items() if m not in moved)
    first = {n: rows_of_spark(wh.snapshot("gold", n)) for n in warehouse.GOLD_TABLES}
    warehouse.apply_extract(wh, one_month, CFG)
    for n in warehouse.GOLD_TABLES:
        assert rows_of_spark(wh.snapshot("gold", n)) == first[n], n


def test_next_run_repairs_gold_after_a_stop(spark, small_dir, scratch, monkeypatch):
    import pytest

    from orderhouse.plans import warehouse

    wh = Warehouse(spark, root=f"{scratch}/wh-stop")
    extract = tables.order_updates(spark, small_dir)
    warehouse.refresh(spark, small_dir, CFG, wh)
    publish = wh.publish_table

    def stop(df, layer, name, partition_by=None):
        if name == "dim_restaurant":
            raise InterruptedError
        return publish(df, layer, name, partition_by)

    monkeypatch.setattr(wh, "publish_table", stop)
    with pytest.raises(InterruptedError):
        warehouse.apply_extract(wh, extract, CFG)
    monkeypatch.undo()
    warehouse.apply_extract(wh, extract.limit(0), CFG)
    merged = wh.table("silver", "clean_orders").drop("extracted_at")
    full = {
        "fct_delivery": gold.fct_delivery(merged, CFG),
        "dim_customer": gold.dim_customer(tables.customers(spark, small_dir), merged, CFG),
        "dim_rider": gold.dim_rider(tables.riders(spark, small_dir), merged, CFG),
        "dim_restaurant": gold.dim_restaurant(tables.restaurants(spark, small_dir), merged, CFG),
    }
    for name, df in full.items():
        assert rows_of_spark(wh.table("gold", name).select(*df.columns)) == rows_of_spark(df), name


def test_republishing_keeps_whole_versions_readable(spark, scratch):
    wh = Warehouse(spark, root=f"{scratch}/wh-versions")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    before = wh.publish_table(first, "scratch", "numbers", ["part"])
    changed = spark.createDataFrame([(3, "b")], "n int, part string")
    after = wh.publish_partitions(changed, "scratch", "numbers", "part", ["b"])
    assert rows_of_spark(before) == rows_of_spark(first)
    assert sorted(r.n for r in after.collect()) == [1, 3]
    emptied = wh.publish_partitions(changed.limit(0), "scratch", "numbers", "part", ["b"])
    assert [r.n for r in emptied.collect()] == [1]


def test_corrected_summary_matches_sql(spark, data_dir):
    assert_same(jobs.corrected_restaurant_summary(spark, data_dir), duck(data_dir),
                updates_sql.CORRECTED_RESTAURANT_SUMMARY_SQL)
