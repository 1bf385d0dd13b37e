"""Validation and cleaning of raw order rows.

Filters look at raw values (a key of only spaces passes the NULL check and
becomes NULL afterwards), and every cleaned value is derived from its raw
column in one projection, so no rule sees another rule's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.config import CITIES, UNKNOWN_CITY, as_of_literal
from orderhouse.functions.text import allow_list, blank_to_null, trim_spaces

KEY_COLUMNS = ("customer_id", "rider_id", "restaurant_id")
TEXT_COLUMNS = ("cuisine_type", "payment_method", "delivery_status")


# -- row predicates -----------------------------------------------------------

def has_keys(cols=KEY_COLUMNS) -> Column:
    """All raw keys present (blank or padded keys pass)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def time_known_and_not_future(as_of: str, ts: str = "order_datetime") -> Column:
    """The order time is known and not after the run's clock (inclusive)."""
    return F.col(ts).isNotNull() & (F.col(ts) <= as_of_literal(as_of))


def is_valid(as_of: str) -> Column:
    return has_keys() & time_known_and_not_future(as_of)


# -- cleaned columns ------------------------------------------------------------

def clean_item_count(c: Column) -> Column:
    """NULL, zero or negative becomes 1."""
    return F.greatest(F.coalesce(c.cast("int"), F.lit(1)), F.lit(1))


def clamp_money(c: Column) -> Column:
    """NULL or negative becomes 0; four decimals are kept."""
    return F.greatest(F.coalesce(c.cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)")),
                      F.lit(0).cast("decimal(18,4)"))


def clean_rating(c: Column) -> Column:
    """A rating from 1 to 5 inclusive, rounded half up to one place; else NULL.

    The double is read through its shortest decimal form, so 4.35 rounds to
    4.4.  The range is checked on the raw value, before rounding, and the cast
    only sees in-range values.
    """
    in_range = F.when(c.between(1.0, 5.0), c)
    return F.round(in_range.cast("decimal(38,18)"), 1).cast("decimal(2,1)")


def clean_city(c: Column, cities=CITIES) -> Column:
    return allow_list(c, cities, UNKNOWN_CITY)


def cleaned_columns(cities=CITIES) -> dict[str, Column]:
    """The cleaned form of every raw column, keyed by output name."""
    total = clamp_money(F.col("order_total"))
    fee = clamp_money(F.col("delivery_fee"))
    return {
        "order_id": F.col("order_id"),
        "order_datetime": F.col("order_datetime").cast("timestamp_ntz"),
        "customer_id": blank_to_null("customer_id"),
        "rider_id": blank_to_null("rider_id"),
        "restaurant_id": blank_to_null("restaurant_id"),
        "city": clean_city(F.col("city"), cities),
        "cuisine_type": trim_spaces("cuisine_type"),
        "item_count": clean_item_count(F.col("item_count")),
        "order_total": total,
        "delivery_fee": fee,
        "grand_total": (total + fee).cast("decimal(19,4)"),
        "payment_method": trim_spaces("payment_method"),
        "delivery_status": trim_spaces("delivery_status"),
        "customer_rating": clean_rating(F.col("customer_rating")),
    }


# -- query-level operators ------------------------------------------------------

def require_keys(orders: DataFrame) -> DataFrame:
    """Raw rows whose three raw keys are all non-NULL, unchanged."""
    return orders.filter(has_keys())


def reject_future(orders: DataFrame, as_of: str) -> DataFrame:
    """Raw rows with a known order time not after ``as_of``, unchanged."""
    return orders.filter(time_known_and_not_future(as_of))


def normalize_keys(orders: DataFrame) -> DataFrame:
    """Trim the three foreign keys; blanks become NULL."""
    return orders.select(
        "order_id", *[blank_to_null(k).alias(k) for k in KEY_COLUMNS]
    )


def city_allow_list(orders: DataFrame, cities=CITIES) -> DataFrame:
    """How every distinct raw city maps onto the allowed list, with row counts."""
    return (
        orders.groupBy(F.col("city").alias("raw_city"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_city", clean_city(F.col("raw_city"), cities).alias("city"), "rows")
    )


def trim_text(orders: DataFrame) -> DataFrame:
    """Raw and trimmed value of each text column, with row counts."""
    stacked = orders.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                    for c in TEXT_COLUMNS
                ]
            )
        ).alias("kv")
    ).select("kv.column_name", "kv.raw_value")
    return (
        stacked.groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("column_name", "raw_value", trim_spaces("raw_value").alias("trimmed_value"), "rows")
    )


def clamp_measures(orders: DataFrame) -> DataFrame:
    """Clamped item count, total and fee, plus the unrounded grand total."""
    total = clamp_money(F.col("order_total"))
    fee = clamp_money(F.col("delivery_fee"))
    return orders.select(
        "order_id",
        clean_item_count(F.col("item_count")).alias("item_count"),
        total.alias("order_total"),
        fee.alias("delivery_fee"),
        (total + fee).cast("decimal(19,4)").alias("grand_total"),
    )


def validate_rating(orders: DataFrame) -> DataFrame:
    """How every distinct raw rating is cleaned, with row counts."""
    return (
        orders.groupBy(F.col("customer_rating").alias("raw_rating"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_rating", clean_rating(F.col("raw_rating")).alias("customer_rating"), "rows")
    )
