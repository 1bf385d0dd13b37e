"""What customers will spend in the coming months, learned from their own past."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.sources.store import checkpoint_root

DAYS = (30, 90, 180)


def _habits(orders: DataFrame, until: str) -> DataFrame:
    """Per customer: spending, orders and days since the last one in the months before
    ``until``.  Older orders are left out, as their number grows with the records kept."""
    age = F.datediff(F.lit(until).cast("date"), F.col("order_datetime").cast("date"))
    value = F.col("grand_total").cast("double")
    known = orders.where(F.col("order_datetime") <= F.lit(until).cast("timestamp_ntz"))
    lately = [F.sum(F.when(age <= days, value).otherwise(0.0)).alias(f"spent_{days}") for days in DAYS]
    often = [F.count_if(age <= days).cast("double").alias(f"orders_{days}") for days in DAYS]
    habits = known.groupBy("customer_id").agg(
        F.least(F.min(age), F.lit(DAYS[-1])).cast("double").alias("quiet_days"), *lately, *often
    )
    inputs = [c for c in habits.columns if c != "customer_id"]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(habits)


def customer_value_estimates(history: DataFrame, now: str, before: str) -> DataFrame:
    """``customer_id, estimated_value`` of every customer in ``history``: what they will
    spend in a period as long as that from ``before`` to ``now``.

    A linear model learns what customers known at ``before`` spent until ``now``, and
    then sees the same customers, and newer ones, at ``now``.  A few customers spend
    most, and next time perhaps more than anyone before, which trees cannot say.  Without any customer
    known at ``before``, nobody is expected to spend anything.
    """
    checkpoint_root(history.sparkSession)
    orders = history.where("customer_id is not null").select("customer_id", "order_datetime", "grand_total").checkpoint()
    since = orders.where(F.col("order_datetime") > F.lit(before).cast("timestamp_ntz"))
    spent = since.groupBy("customer_id").agg(F.sum(F.col("grand_total").cast("double")).alias("label"))
    train = _habits(orders, before).join(spent, "customer_id", "left").fillna(0.0, ["label"]).checkpoint()
    asked = _habits(orders, now)
    if train.isEmpty():
        return asked.select("customer_id", F.lit(0.0).alias("estimated_value"))
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1)
    scored = model.fit(train).transform(asked)
    return scored.select("customer_id", F.greatest("prediction", F.lit(0.0)).alias("estimated_value"))
