"""Joins that move only the rows that may match."""

from pyspark.sql import functions as F

from orderhouse.operators.membership import may_be_in, without


def test_only_rows_that_may_match_are_joined_and_the_rest_is_exact(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, F.col("id") - 5_000).alias("key"), F.col("id").alias("text"))
    keys = spark.range(-100, 100).select(F.col("id").alias("key"))
    assert rows.where(may_be_in(keys, "key")).join(keys, "key").count() == rows.join(keys, "key").count() > 0
    assert rows.where(may_be_in(keys, "key")).count() < 400
    left = without(rows, keys, "key")
    expected = rows.join(keys, "key", "left_anti").select("key", "text")
    assert left.count() == expected.count() and left.exceptAll(expected).isEmpty()


def test_no_keys_leave_every_row(spark):
    rows = spark.range(10).toDF("key")
    assert without(rows, rows.where("key < 0"), "key").count() == 10
