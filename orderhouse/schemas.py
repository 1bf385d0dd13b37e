"""Declared schemas of the sources and of the published tables.

Every source field is nullable: the extracts enforce nothing, and the
cleaning rules decide what a missing value means.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ORDERS = _schema(
    ("order_id", StringType()),
    ("order_datetime", TimestampNTZType()),
    ("customer_id", StringType()),
    ("rider_id", StringType()),
    ("restaurant_id", StringType()),
    ("city", StringType()),
    ("cuisine_type", StringType()),
    ("item_count", IntegerType()),
    ("order_total", MONEY),
    ("delivery_fee", MONEY),
    ("payment_method", StringType()),
    ("delivery_status", StringType()),
    ("customer_rating", DoubleType()),
)

ORDER_UPDATES = StructType(ORDERS.fields + [StructField("extracted_at", TimestampNTZType(), True)])

CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("city", StringType()),
    ("phone", StringType()),
    ("signup_date", DateType()),
)

RIDERS = _schema(
    ("rider_id", StringType()),
    ("rider_name", StringType()),
    ("city", StringType()),
    ("vehicle", StringType()),
)

TRIPS = _schema(
    ("trip_id", LongType()),
    ("order_id", StringType()),
    ("rider_id", StringType()),
    ("picked_up_at", TimestampNTZType()),
    ("dropped_off_at", TimestampNTZType()),
    ("promised_minutes", IntegerType()),
)

RESTAURANTS = _schema(
    ("restaurant_id", StringType()),
    ("restaurant_name", StringType()),
    ("cuisine_type", StringType()),
    ("city", StringType()),
)

ORDER_COLUMNS = [f.name for f in ORDERS.fields]

# Silver clean orders, in published column order.
CLEAN_ORDERS_DDL = (
    "order_id string, order_datetime timestamp_ntz, order_date date, order_month date, "
    "order_hour smallint, order_day_of_week string, order_month_name string, "
    "customer_id string, rider_id string, restaurant_id string, city string, "
    "cuisine_type string, item_count int, order_total decimal(18,4), "
    "delivery_fee decimal(18,4), grand_total decimal(19,4), payment_method string, "
    "delivery_status string, customer_rating decimal(2,1)"
)
CLEAN_ORDER_COLUMNS = [
    "order_id",
    "order_datetime",
    "order_date",
    "order_month",
    "order_hour",
    "order_day_of_week",
    "order_month_name",
    "customer_id",
    "rider_id",
    "restaurant_id",
    "city",
    "cuisine_type",
    "item_count",
    "order_total",
    "delivery_fee",
    "grand_total",
    "payment_method",
    "delivery_status",
    "customer_rating",
]
