"""How long deliveries take and how busy couriers are, from their trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.functions.calendar import wall_micros
from orderhouse.functions.exact import pct_half_up, ratio_half_up

MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def order_trips(trips: DataFrame) -> DataFrame:
    """Each order's last drop-off and smallest promise.  Applied to its own results,
    also of parts of the trips, it gives the same."""
    return trips.groupBy(F.trim("order_id").alias("order_id")).agg(
        F.max("dropped_off_at").alias("dropped_off_at"), F.min("promised_minutes").alias("promised_minutes")
    ).where("order_id is not null")


def timed_deliveries(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered orders with ``took``, microseconds until the last drop-off of their
    trips, and ``promised_minutes``, the smallest promise.  Without a drop-off after the
    order, it is not timed."""
    took = wall_micros(F.col("dropped_off_at")) - wall_micros(F.col("order_datetime"))
    timed = fact.where("is_delivered").join(order_trips(trips), "order_id", "left")
    return timed.withColumn("took", F.when(took >= 0, took))


def late_by() -> Column:
    """Microseconds beyond the promise; NULL if untimed or without a promise."""
    return F.col("took") - F.col("promised_minutes").cast("bigint") * MINUTE_US


def late_deliveries(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """One row per order that arrived later than promised."""
    late = timed_deliveries(fact, trips).withColumn("late", late_by()).where("late > 0")
    return late.select(
        "order_id", "city", "rider_id", "order_datetime", "promised_minutes",
        ratio_half_up("took", f"{MINUTE_US}", 2, "decimal(18,2)").alias("delivery_minutes"),
        ratio_half_up("late", f"{MINUTE_US}", 2, "decimal(18,2)").alias("minutes_late"),
    )


def punctuality(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivery times and lateness per city and order month."""
    timed = timed_deliveries(fact, trips)
    known = late_by().isNotNull()
    months = timed.groupBy("city", "order_month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count("took").alias("timed_orders"),
        F.sum(F.col("took").cast("decimal(38,0)")).alias("total"),
        F.expr("cast(percentile_disc(0.9) within group (order by took) as bigint)").alias("p90"),
        F.count_if(known).alias("promised_orders"),
        F.count_if(late_by() > 0).alias("late_orders"),
    )
    return months.select(
        "city",
        "order_month",
        "delivered_orders",
        "timed_orders",
        ratio_half_up("total", f"timed_orders * {MINUTE_US}", 2, "decimal(18,2)").alias("avg_minutes"),
        ratio_half_up("p90", f"{MINUTE_US}", 2, "decimal(18,2)").alias("p90_minutes"),
        "promised_orders",
        "late_orders",
        pct_half_up("late_orders", "promised_orders").alias("late_pct"),
    )


def _busy(trips: Column) -> Column:
    """Length of the union of intervals in ascending order."""

    def add(done: Column, trip: Column) -> Column:
        start = F.greatest(trip["start"], done["until"])
        more = F.greatest(trip["end"] - start, F.lit(0).cast("bigint"))
        return F.struct(
            F.greatest(done["until"], trip["end"]).alias("until"), (done["busy"] + more).alias("busy")
        )

    begin = F.struct(F.lit(-(2**62)).cast("bigint").alias("until"), F.lit(0).cast("bigint").alias("busy"))
    return F.aggregate(F.array_sort(trips), begin, add, lambda done: done["busy"])


def shift_utilisation(shifts: DataFrame, trips: DataFrame) -> DataFrame:
    """Per shift: trips that ran in it, its minutes, and those with at least one
    trip running.

    Shifts and trips meet on rider and day, so a rider's whole history never
    comes together; a shift's own trips are few.
    """
    rider = F.nullif(F.trim("rider_id"), F.lit("")).alias("rider_id")

    def spans(table: DataFrame, start: str, end: str, *columns: str) -> DataFrame:
        rows = table.select(*columns, rider, wall_micros(F.col(start)).alias("start"), wall_micros(F.col(end)).alias("end"))
        return rows.where("rider_id is not null and end > start").distinct()

    def days(start: str, end: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(start) / DAY_US), F.floor((F.col(end) - 1) / DAY_US))).alias("day")

    keys = ["shift_id", "rider_id", "shift_start", "shift_end"]
    planned = spans(shifts, "shift_start", "shift_end", "shift_id", "shift_start", "shift_end")
    ridden = spans(trips, "picked_up_at", "dropped_off_at", "trip_id").toDF("trip_id", "rider_id", "left", "back")
    by_day = planned.select("*", days("start", "end")).join(
        ridden.select("*", days("left", "back")), ["rider_id", "day"]
    )
    inside = F.struct(F.greatest("left", "start").alias("start"), F.least("back", "end").alias("end"))
    met = by_day.where("left < end and back > start").groupBy(*keys).agg(
        F.count_distinct("trip_id").alias("trips"), F.collect_set(inside).alias("parts")
    )
    worked = met.select(*keys, "trips", _busy(F.col("parts")).alias("busy"))
    rows = planned.join(worked, keys, "left").withColumn("busy", F.coalesce("busy", F.lit(0)))
    return rows.select(
        *keys,
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        ratio_half_up("end - start", f"{MINUTE_US}", 2, "decimal(18,2)").alias("shift_minutes"),
        ratio_half_up("busy", f"{MINUTE_US}", 2, "decimal(18,2)").alias("busy_minutes"),
        pct_half_up("busy", "end - start").alias("utilisation_pct"),
    )


def peak_couriers(fact: DataFrame, trips: DataFrame) -> DataFrame:
    """Per city and day, the riders on the road, the most at one moment, and the first
    such moment.

    Trips are cut at full hours, so that each hour of a city is swept on its own,
    however many trips a city has.
    """
    start, end = wall_micros(F.col("picked_up_at")), wall_micros(F.col("dropped_off_at"))
    rides = trips.select(
        F.trim("order_id").alias("order_id"), F.trim("rider_id").alias("rider_id"), start.alias("start"), end.alias("end")
    ).where("end > start and rider_id <> ''")
    hours = F.explode(F.sequence(F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US))).alias("hour")
    parts = rides.join(fact.select("order_id", "city"), "order_id").select("city", "rider_id", "start", "end", hours)
    parts = parts.select(
        "city", "rider_id", "hour",
        F.greatest("start", F.col("hour") * HOUR_US).alias("start"), F.least("end", (F.col("hour") + 1) * HOUR_US).alias("end"),
    ).distinct()
    # Where trips of one rider overlap, the later one counts from the end of those before.
    before = Window.partitionBy("city", "hour", "rider_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")
    changes = parts.select("city", "hour", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    )).alias("e")).groupBy("city", "hour", "e.at").agg(F.sum("e.change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("city", "hour").orderBy("at"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int")).alias("day")
    peaks = changes.select("city", day, F.struct(level.alias("couriers"), (-F.col("at")).alias("at")).alias("peak"))
    peaks = peaks.groupBy("city", "day").agg(F.max("peak").alias("peak"))
    riders = parts.select("city", day, "rider_id").distinct().groupBy("city", "day").agg(F.count(F.lit(1)).alias("couriers"))
    moment = F.timestamp_add("MICROSECOND", -F.col("peak.at"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return riders.join(peaks, riders["city"].eqNullSafe(peaks["city"]) & (riders["day"] == peaks["day"])).select(
        riders["city"], riders["day"], "couriers", F.col("peak.couriers").alias("peak_couriers"), moment.alias("peak_start")
    )
