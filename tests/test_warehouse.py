"""Layered warehouse: raw loads, bronze views, refresh laws, reconciliation
and the CSV round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderhouse import jobs
from orderhouse.sources import tables
from orderhouse.sources.store import Warehouse
from tests.compare import rows_of_spark


def _as_dict(df, key, value):
    return {tuple(r[k] for k in key): r[value] for r in df.collect()}


def test_load_raw_sources_counts(spark, small_dir):
    got = _as_dict(jobs.load_raw_sources(spark, small_dir), ["source"], "row_count")
    for name in ("orders", "customers", "riders", "restaurants"):
        assert got[(name,)] == tables.read_source(spark, small_dir, name).count()
    wh = Warehouse(spark)
    raw = wh.table("raw", "orders")
    assert rows_of_spark(raw) == rows_of_spark(tables.orders(spark, small_dir))


def test_bronze_orders_equal_source(spark, small_dir):
    bronze = jobs.bronze_views(spark, small_dir)
    assert rows_of_spark(bronze) == rows_of_spark(tables.orders(spark, small_dir))
    views = {t.name: t.tableType for t in spark.catalog.listTables("bronze")}
    assert {views[n] for n in ("orders", "customers", "riders", "restaurants")} == {"VIEW"}


def test_refresh_twice_gives_identical_tables(spark, small_dir):
    first = _as_dict(jobs.refresh_warehouse(spark, small_dir), ["layer", "table_name"], "row_count")
    wh = Warehouse(spark)
    snap = {n: rows_of_spark(wh.table("gold", n)) for n in ("fct_delivery", "dim_customer")}
    second = _as_dict(jobs.refresh_warehouse(spark, small_dir), ["layer", "table_name"], "row_count")
    assert first == second
    assert len(first) == 13  # 4 raw, 4 bronze, 1 silver, 4 gold
    assert first[("gold", "fct_delivery")] == first[("silver", "clean_orders")]
    assert first[("gold", "dim_customer")] == first[("raw", "customers")]
    for n, rows in snap.items():
        assert rows_of_spark(wh.table("gold", n)) == rows


def test_reconciliation_passes(spark, small_dir):
    rows = jobs.warehouse_reconciliation(spark, small_dir).collect()
    assert len(rows) == 7
    assert all(r.passed for r in rows), rows


def test_csv_round_trip_is_exact(spark, data_dir):
    back = jobs.csv_export_round_trip(spark, data_dir)
    clean = jobs._clean(spark, data_dir)
    assert back.schema.simpleString() == clean.schema.simpleString()
    assert rows_of_spark(back) == rows_of_spark(clean)


def test_csv_round_trip_keeps_awkward_strings(spark, scratch):
    from orderhouse.sources import csv_io

    # Made-up values chosen to stress CSV quoting.
    values = [None, "", "  padded\t", 'say "hi", ok', "two\nlines", "Cañón"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    path = f"{scratch}/awkward_csv"
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, "i int, s string")
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    assert back.filter(F.col("s").isNull()).count() == 1


def test_csv_seeds_load_with_declared_schema(spark, small_dir, scratch):
    from orderhouse.sources import csv_io

    for source in ("orders", "customers", "riders", "restaurants"):
        df = tables.read_source(spark, small_dir, source)
        path = f"{scratch}/seed_{source}"
        csv_io.write_csv(df, path)
        back = tables.read_csv_source(spark, path, source)
        # An empty cell, quoted or not, is NULL.
        text = {c for c, kind in df.dtypes if kind == "string"}
        given = df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in df.columns])
        assert rows_of_spark(back) == rows_of_spark(given), source


def test_malformed_csv_seed_fails(spark, scratch):
    import pytest
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    from orderhouse.schemas import ORDER_COLUMNS

    path = f"{scratch}/bad_seed"
    spark.createDataFrame(
        [("ORD000001", "2024-01-01 10:00:00.000000", "C1", "R1", "T1", "Cebu", "Korean", "two",
          "10.0000", "29.0000", "Maya", "Delivered", "4.0")],
        ",".join(f"{name} string" for name in ORDER_COLUMNS),
    ).write.option("header", True).csv(path)
    with pytest.raises((PySparkException, Py4JJavaError)):
        tables.read_csv_source(spark, path, "orders").collect()


def test_refresh_after_a_stop_ends_with_the_same_tables(spark, small_dir, scratch):
    from orderhouse.config import PipelineConfig
    from orderhouse.plans import warehouse

    cfg = PipelineConfig()
    clean_run = Warehouse(spark, root=f"{scratch}/wh-clean")
    warehouse.refresh(spark, small_dir, cfg, clean_run)
    expected = {n: rows_of_spark(clean_run.snapshot("gold", n)) for n in warehouse.GOLD_TABLES}
    stopped = Warehouse(spark, root=f"{scratch}/wh-stopped")
    warehouse.load_raw(spark, small_dir, stopped)
    warehouse.publish_bronze(stopped)
    warehouse.refresh(spark, small_dir, cfg, stopped)
    for n in warehouse.GOLD_TABLES:
        assert rows_of_spark(stopped.snapshot("gold", n)) == expected[n], n


def test_raw_load_fails_on_a_mistyped_source(spark, small_dir, scratch):
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq
    import pytest
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException

    folder = f"{scratch}/mistyped"
    os.makedirs(folder)
    for name in ("delivery_customers", "delivery_riders", "delivery_restaurants"):
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    table = pq.read_table(f"{small_dir}/delivery_orders.parquet")
    # item_count deliberately stored as text to break the declared schema.
    bad = table.set_column(
        table.schema.get_field_index("item_count"), "item_count",
        pa.array([str(v) for v in table.column("item_count").to_pylist()]),
    )
    pq.write_table(bad, f"{folder}/delivery_orders.parquet")
    with pytest.raises((PySparkException, Py4JJavaError)):
        jobs.load_raw_sources(spark, folder).collect()
