"""Histories, sessions, similar restaurants, couriers on the road, active customers and
extract changes, each against a plain loop over the same rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderhouse import jobs
from orderhouse.config import PipelineConfig
from orderhouse.operators.changes import extract_changes
from orderhouse.operators.similar import most_similar
from orderhouse.plans import deliveries
from orderhouse.sources import tables

CFG = PipelineConfig()
MINUTE = dt.timedelta(minutes=1)


def cents(value) -> Decimal:
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["small", "odd", "hot"])
def fact(request, spark, small_dir, odd_dir):
    """Fact rows; in the last case a third are of one customer and one restaurant, many
    of them within a few hours."""
    if request.param != "hot":
        return jobs._fact(spark, small_dir if request.param == "small" else odd_dir).checkpoint()
    rows = jobs._fact(spark, small_dir)
    hot = F.crc32("order_id") % 3 == 0
    near = F.expr("timestamp_ntz'2024-03-04 22:10:00' + make_interval(0, 0, 0, 0, 0, crc32(order_id) % 300)")
    return rows.withColumns(
        {
            "customer_id": F.when(hot, "C0001").otherwise(F.col("customer_id")),
            "restaurant_id": F.when(hot & (F.crc32("order_id") % 2 == 0), "REST0001").otherwise(F.col("restaurant_id")),
            "order_datetime": F.when(hot, near).otherwise(F.col("order_datetime")),
        }
    ).checkpoint()


def by_key(rows, key):
    found = defaultdict(list)
    for row in rows:
        if row[key] is not None:
            found[row[key]].append(row)
    return found


@pytest.mark.parametrize("large", [2, 5, 1000])
def test_most_similar(fact, large):
    """With small limits, members are dealt in blocks and the largest are noted."""
    members = defaultdict(set)
    for row in fact.collect():
        if row.restaurant_id is not None and row.customer_id is not None:
            members[row.restaurant_id].add(row.customer_id)
    expected = Counter()
    for item, own in members.items():
        met = [(o, len(own & theirs), len(own | theirs)) for o, theirs in members.items() if o != item and own & theirs]
        met.sort(key=lambda m: (-m[1] / m[2], -m[1], m[0].encode()))
        expected.update((item, o, n, n / union, at) for at, (o, n, union) in enumerate(met[:10], 1))
    got = most_similar(fact, "restaurant_id", "customer_id", large=large)
    assert Counter(map(tuple, got.collect())) == expected


def test_peak_couriers(spark, fact, small_dir):
    trips = tables.trips(spark, small_dir)
    longer = trips.withColumn("dropped_off_at", F.expr("dropped_off_at + interval 20 hours")).where("trip_id % 50 = 0")
    trips = trips.unionByName(longer).checkpoint()
    cities = {r.order_id: r.city for r in fact.collect()}
    rides = defaultdict(list)
    for r in trips.collect():
        order, rider = (r.order_id or "").strip(" "), (r.rider_id or "").strip(" ")
        if order in cities and rider and r.picked_up_at and r.dropped_off_at and r.dropped_off_at > r.picked_up_at:
            day = r.picked_up_at.replace(hour=0, minute=0, second=0, microsecond=0)
            while day < r.dropped_off_at:
                rides[cities[order], day].append((max(day, r.picked_up_at), min(day + 1440 * MINUTE, r.dropped_off_at), rider))
                day += 1440 * MINUTE
    expected = Counter()
    for (city, day), parts in rides.items():
        levels = [(-len({rider for a, b, rider in parts if a <= at < b}), at) for at, _, _ in parts]
        most, first = min(levels)
        expected[city, day.date(), len({rider for *_, rider in parts}), -most, first] += 1
    assert Counter(map(tuple, deliveries.peak_couriers(fact, trips).collect())) == expected


def test_extract_changes(spark):
    draw = random.Random(2)  # made-up rows
    def extract():
        rows = [(draw.choice(["a", "b", " b", None, *map(str, range(60))]), draw.choice(["x", "", None]), draw.randint(0, 1)) for _ in range(90)]
        return rows + rows[:9]
    earlier, later = extract(), extract()
    later += [r for r in earlier if r[0] and r[0] > "3"]
    earlier = [r for r in earlier if r[0] != "b"]
    schema = "id string, name string, n int"
    got = extract_changes(spark.createDataFrame(earlier, schema), spark.createDataFrame(later, schema), "id").collect()
    expected = set()
    for key in {r[0] for r in earlier + later}:
        a, b = ({r[1:] for r in rows if r[0] == key} for rows in (earlier, later))
        if a != b:
            columns = tuple(c for at, c in enumerate(("name", "n")) if {r[at] for r in a} != {r[at] for r in b})
            expected.add((key, "changed", columns) if a and b else (key, "removed" if a else "added", None))
    assert {(r.id, r.change, None if r.changed_columns is None else tuple(r.changed_columns)) for r in got} == expected
    assert len(got) == len(expected) and {"added", "removed", "changed"} == {r.change for r in got}


def test_delivery_time_estimates_know_no_later_time(spark, data_dir):
    fact, trips = jobs._fact(spark, data_dir).checkpoint(), tables.trips(spark, data_dir)
    since = dt.datetime(2024, 12, 1)
    rows = jobs.delivery_time_estimate(spark, data_dir).collect()
    assert len(rows) == fact.where(F.col("order_datetime") >= F.lit("2024-12-01").cast("timestamp_ntz")).count()
    assert all(r.estimated_minutes > 0 for r in rows)
    assert {r.order_id for r in rows} == {r.order_id for r in fact.collect() if r.order_datetime >= since}
    timed = deliveries.timed_deliveries(fact, trips).where("took is not null").collect()
    learned = sorted(r.took / 6e7 for r in timed if r.dropped_off_at < since)
    usual = learned[len(learned) // 2]
    actual = [(float(r.actual_minutes), r.estimated_minutes) for r in rows if r.actual_minutes is not None]
    median = lambda values: statistics.median(values)
    assert len(actual) >= 500
    assert median(abs(a - e) for a, e in actual) <= 0.9 * median(abs(a - usual) for a, _ in actual)
    # Other statuses, ratings and trips of the estimated orders.
    from orderhouse.ml.delivery_time import delivery_time_estimates

    later = F.col("order_datetime") >= F.lit("2024-12-01").cast("timestamp_ntz")
    changed = fact.withColumns({"is_delivered": F.col("is_delivered") | later, "customer_rating": F.when(~later, F.col("customer_rating"))})
    moved = F.when(F.col("dropped_off_at") >= F.lit("2024-12-01").cast("timestamp_ntz"), F.expr("dropped_off_at + interval 9 hours"))
    others = trips.withColumn("dropped_off_at", F.coalesce(moved, "dropped_off_at"))
    again = delivery_time_estimates(changed, others, "2024-12-01 00:00:00").collect()
    assert {r.order_id: round(r.estimated_minutes, 6) for r in again} == {r.order_id: round(r.estimated_minutes, 6) for r in rows}
