"""Keep-latest deduplication moves and compares only rows whose id repeats."""

import pytest
from pyspark.sql import functions as F

from orderhouse.operators import dedup
from orderhouse.sources import tables
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def extract(spark, small_dir):
    orders = tables.orders(spark, small_dir).where("order_id is not null").dropDuplicates(["order_id"])
    again = orders.where("order_id like '%7'").withColumn("order_total", F.col("order_total") + 1)
    without_id = orders.limit(3).withColumn("order_id", F.lit(None).cast("string"))
    return orders.unionByName(again).unionByName(again).unionByName(without_id).localCheckpoint()


def test_ids_with_one_row_are_not_compared(extract):
    compared = extract.filter(dedup._repeats(extract, "order_id"))
    repeated = extract.where("order_id is null or order_id like '%7'")
    assert repeated.count() <= compared.count() < repeated.count() + 10


def test_winners_and_superseded_rows_make_up_the_extract(extract):
    winners, lost = dedup.keep_latest(extract), dedup.superseded(extract)
    assert winners.count() == winners.select("order_id").distinct().count() == extract.select("order_id").distinct().count()
    assert rows_of_spark(winners) + rows_of_spark(lost) == rows_of_spark(extract)
