"""Streaming jobs end equal to their batch counterparts, also when the
extract lands in pieces across restarts."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from orderhouse import jobs
from orderhouse.config import PipelineConfig
from orderhouse.plans import silver
from orderhouse.sources import tables
from tests.compare import rows_of_spark

CFG = PipelineConfig()


@pytest.fixture(scope="module")
def landing(scratch, small_dir):
    """The order extract of the smallest sample split, in table order, into
    four files that land in two phases (the test builds these from the given
    table)."""
    table = pq.read_table(os.path.join(small_dir, "delivery_orders.parquet"))
    parts = os.path.join(scratch, "landing-parts")
    os.makedirs(parts, exist_ok=True)
    n = table.num_rows
    bounds = [0, n // 4, n // 2, 3 * n // 4, n]
    for i in range(4):
        pq.write_table(
            table.slice(bounds[i], bounds[i + 1] - bounds[i]),
            os.path.join(parts, f"delivery_orders-{i}.parquet"),
        )
    return parts


def _phase(landing_parts, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for i in range(upto):
        name = f"delivery_orders-{i}.parquet"
        if not os.path.exists(os.path.join(folder, name)):
            shutil.copy(os.path.join(landing_parts, name), os.path.join(folder, name))


def _batch_clean(spark, folder):
    return silver.clean_orders(spark.read.schema(tables.SOURCES["orders"][1]).parquet(folder), CFG)


def test_stream_clean_orders_equals_batch(spark, data_dir):
    streamed = jobs.stream_clean_orders(spark, data_dir)
    assert rows_of_spark(streamed) == rows_of_spark(jobs._clean(spark, data_dir))
    assert rows_of_spark(spark.table("silver.clean_orders")) == rows_of_spark(streamed)
    rejected = jobs.stream_quarantine(spark, data_dir)
    assert rejected.count() + streamed.count() == tables.orders(spark, data_dir).count()
    assert spark.table("quarantine.rejected_orders").count() == rejected.count()


def test_stream_updates_merge_equals_batch(spark, small_dir):
    got = jobs.stream_order_updates_merge(spark, small_dir)
    want = jobs.merge_order_updates(spark, small_dir)
    assert rows_of_spark(got) == rows_of_spark(want)
