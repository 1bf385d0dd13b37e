"""Jobs on trips and shifts, CSV loading, and wall-clock times."""

from __future__ import annotations

import os

import duckdb
import pytest

from orderhouse import jobs, schemas
from orderhouse.operators.gaps import consecutive_gap_stats
from orderhouse.plans.warehouse import load_csv_seeds
from orderhouse.sources import csv_io, tables


def test_punctuality_counts_and_times(spark, data_dir):
    jobs._fact(spark, data_dir).where("is_delivered").select(
        "order_id", "city", "order_month", "order_datetime"
    ).toPandas().to_parquet(path := f"{os.environ.get('TMPDIR', '/tmp')}/fact-{os.getpid()}.parquet")
    expected = duckdb.sql(f"""
        with done as (select trim(order_id, ' ') id, max(dropped_off_at) d, min(promised_minutes) p
                      from '{data_dir}/delivery_trips.parquet' group by 1),
        timed as (select f.*, p, case when d >= order_datetime then epoch_us(d) - epoch_us(order_datetime) end t
                  from '{path}' f left join done on id = order_id)
        select city, order_month::date, count(*), count(t), quantile_disc(t, 0.9) / 6e7,
               count(*) filter (t is not null and p is not null), count(*) filter (t > p::bigint * 60000000)
        from timed group by 1, 2""").fetchall()
    os.remove(path)
    got = {(r.city, r.order_month): r for r in jobs.delivery_punctuality(spark, data_dir).collect()}
    assert len(got) == len(expected)
    for city, month, delivered, timed, p90, promised, late in expected:
        row = got[city, month]
        assert (row.delivered_orders, row.timed_orders, row.promised_orders, row.late_orders) == (
            delivered, timed, promised, late,
        )
        assert (p90 is None) == (row.p90_minutes is None)
        assert p90 is None or abs(p90 - float(row.p90_minutes)) <= 0.0051


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_gaps_do_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2024-03-10 01:30:00", "2024-03-10 02:30:00", "2024-03-10 03:30:00"]
        rows = spark.sql("select 'a' as k, explode(array(%s)) as t" % ", ".join(f"timestamp_ntz'{t}'" for t in times))
        row = consecutive_gap_stats(rows, "k", "t").first()
        assert (row.n, row.max_gap_us, row.last_us - row.first_us) == (3, 3_600_000_000, 7_200_000_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_csv_columns_are_found_by_name(spark, scratch):
    folder = f"{scratch}/csv-by-name"
    os.makedirs(folder)
    path = f"{folder}/delivery_riders.csv"
    with open(path, "w") as out:
        out.write('city,vehicle,rider_id,rider_name\n Cebu,,R001,"NULL, ""x"""\n')
    rows = tables.read_csv_source(spark, path, "riders").collect()
    assert [tuple(r) for r in rows] == [("R001", 'NULL, "x"', " Cebu", None)]
    with open(path, "w") as out:
        out.write("town,vehicle,rider_id,rider_name\nCebu,,R001,x\n")
    with pytest.raises(ValueError, match="city"):
        tables.read_csv_source(spark, path, "riders")
    with pytest.raises(Exception):
        load_csv_seeds(spark, folder)


def test_csv_times_of_other_programs(spark, scratch):
    folder = f"{scratch}/csv-times"
    os.makedirs(folder)
    header = ",".join(schemas.ORDERS.names)
    times = ["2024-05-06 12:13:14", "2024-05-06T12:13:14.5", "2024-05-06 12:13", "2024-05-06 12:13:14.123456"]
    with open(path := f"{folder}/delivery_orders.csv", "w") as out:
        out.write("\n".join([header, *[f"ORD{i},{t},C1,R1,REST1,Cebu,,1,2.5,3,,," for i, t in enumerate(times)]]) + "\n")
    assert not csv_io.has_line_breaks(spark, path)
    got = [str(r.order_datetime) for r in tables.read_csv_source(spark, path, "orders").orderBy("order_id").collect()]
    assert got == ["2024-05-06 12:13:14", "2024-05-06 12:13:14.500000", "2024-05-06 12:13:00", "2024-05-06 12:13:14.123456"]
    for wrong in ("2024-05-06 25:00:00", "yesterday"):
        with open(path, "w") as out:
            out.write(f"{header}\nORD1,{wrong},C1,R1,REST1,Cebu,,1,2.5,3,,,\n")
        with pytest.raises(Exception):
            tables.read_csv_source(spark, path, "orders").collect()
    with open(path, "w") as out:
        out.write(f'{header}\nORD1,,C1,R1,REST1,"two\nlines",,1,2.5,3,,,\n')
    assert csv_io.has_line_breaks(spark, path)
    assert tables.read_csv_source(spark, path, "orders").first().city == "two\nlines"
