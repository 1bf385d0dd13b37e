"""Calendar parts of a wall-clock order time.

Order times are ``timestamp_ntz``: casting to a date, truncating to the month
and taking the hour never consult the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def order_date(ts: Column) -> Column:
    return ts.cast("date")


def order_month(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def order_hour(ts: Column) -> Column:
    return F.hour(ts).cast("smallint")


def day_of_week(ts: Column) -> Column:
    """English three-letter day, ``Mon`` to ``Sun``."""
    return F.date_format(ts.cast("date"), "EEE")


def month_name(ts: Column) -> Column:
    """English month name right-padded with spaces to nine characters."""
    return F.rpad(F.date_format(ts.cast("date"), "MMMM"), 9, " ")


def wall_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock time since the start of 1970, the same in
    every session time zone and with no gap where clocks change."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    minutes = (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def wall_hour(ts: Column) -> Column:
    """The start of a wall-clock time's hour."""
    past = F.make_dt_interval(mins=F.minute(ts), secs=F.date_part(F.lit("SECOND"), ts))
    return (ts - past).cast("timestamp_ntz")


def calendar_columns(ts_name: str = "order_datetime") -> dict[str, Column]:
    ts = F.col(ts_name)
    return {
        "order_date": order_date(ts),
        "order_month": order_month(ts),
        "order_hour": order_hour(ts),
        "order_day_of_week": day_of_week(ts),
        "order_month_name": month_name(ts),
    }
