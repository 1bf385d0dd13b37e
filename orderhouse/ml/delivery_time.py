"""How long an order will take to arrive, learned from earlier deliveries."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.exact import ratio_half_up
from orderhouse.ml.features import dealt_out, encode_target
from orderhouse.plans.deliveries import MINUTE_US, timed_deliveries
from orderhouse.sources.store import checkpoint_root

# What else is known when an order is placed.
ENCODED = ("rider_id", "restaurant_id", "city", "cuisine_type", "order_hour")
NUMERIC = ("order_hour", "weekday", "item_count", "value", *[f"{c}_minutes" for c in ENCODED])
UNKNOWN_MINUTES = 45.0


def delivery_time_estimates(
    fact: DataFrame, trips: DataFrame, since: str, trees: int = 20, seed: int = 5
) -> DataFrame:
    """``order_id, estimated_minutes, actual_minutes`` of every order placed at or after
    ``since``.

    Boosted regression trees learn from deliveries that ended before ``since``, so no
    estimate knows anything of its own month.  Riders, restaurants, cities, cuisines
    and hours enter as the mean minutes of their earlier deliveries, drawn towards the
    overall mean where there are few; NULL and new ones count as average.  If there is
    no earlier delivery at all, the estimate is ``UNKNOWN_MINUTES``.
    """
    checkpoint_root(fact.sparkSession)
    at = F.lit(since).cast("timestamp_ntz")
    known = timed_deliveries(fact, trips).where("took is not null").select("order_id", "took", "dropped_off_at")
    rows = fact.join(known, "order_id", "left")  # an order without an id has no trips
    learn = (F.col("dropped_off_at") < at) & F.col("took").isNotNull()
    rows = rows.select(
        *["order_id", "order_datetime", *ENCODED],
        F.dayofweek("order_date").alias("weekday"),
        F.coalesce("item_count", F.lit(0)).alias("item_count"),
        F.coalesce(F.col("grand_total").cast("double"), F.lit(0.0)).alias("value"),
        "took",
        F.coalesce(learn, F.lit(False)).alias("learn"),
        # Only what is learned from; later times must not reach any feature.
        F.when(learn, F.col("took") / MINUTE_US).alias("minutes"),
    ).where(F.col("learn") | (F.col("order_datetime") >= at)).checkpoint()
    for column in ENCODED:
        rows = encode_target(rows, column, "minutes", f"{column}_minutes", F.col("learn"))
    rows = VectorAssembler(inputCols=list(NUMERIC), outputCol="features").transform(rows).checkpoint()
    asked = rows.where(F.col("order_datetime") >= at)
    train = rows.where("learn")
    if train.isEmpty():
        scored = asked.withColumn("prediction", F.lit(UNKNOWN_MINUTES))
    else:
        model = GBTRegressor(
            featuresCol="features", labelCol="minutes", lossType="absolute", maxIter=trees, maxDepth=5, seed=seed
        )
        scored = model.fit(dealt_out(train.select("features", "minutes"))).transform(asked)
    return scored.select(
        "order_id",
        F.greatest("prediction", F.lit(1.0)).alias("estimated_minutes"),
        ratio_half_up("took", f"{MINUTE_US}", 2, "decimal(18,2)").alias("actual_minutes"),
    )
