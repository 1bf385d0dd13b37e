"""The four delivery sources, the correction extract and the trips, read with declared
schemas.  A value that does not fit its declared type fails the read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderhouse import schemas
from orderhouse.sources import csv_io

# source name -> (file stem in a data folder, declared schema)
SOURCES = {
    "orders": ("delivery_orders", schemas.ORDERS),
    "customers": ("delivery_customers", schemas.CUSTOMERS),
    "riders": ("delivery_riders", schemas.RIDERS),
    "restaurants": ("delivery_restaurants", schemas.RESTAURANTS),
    "order_updates": ("order_updates", schemas.ORDER_UPDATES),
    "trips": ("delivery_trips", schemas.TRIPS),
}


def require_columns(found: list[str], schema: StructType, path: str) -> None:
    """Fail if a declared column is not among those found."""
    missing = [name for name in schema.names if name not in found]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")


def fingerprint(rows: DataFrame) -> str:
    """Names the content of a table, whatever the order of its rows or files: equal
    for equal multisets of rows.  One scan without a shuffle."""
    columns = [F.col(c) for c in rows.columns]
    row_hash = F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")
    count, total = rows.agg(F.count(F.lit(1)), F.sum(row_hash)).first()
    return f"{count}:{total}"


def source_path(data_dir: str, source: str) -> str:
    stem, _ = SOURCES[source]
    return f"{data_dir.rstrip('/')}/{stem}.parquet"


def read_source(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Read one source Parquet table with its declared schema.  A missing or
    renamed column fails the read instead of giving NULLs."""
    _, schema = SOURCES[source]
    path = source_path(data_dir, source)
    require_columns(spark.read.parquet(path).columns, schema, path)
    return spark.read.schema(schema).parquet(path)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "orders")


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "order_updates")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "customers")


def riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "riders")


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "restaurants")


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "trips")


def read_csv_source(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read a CSV seed with a header against the source's declared schema.

    Columns are found by their header names, in any order.  A missing column
    or a malformed value fails the read; an empty cell, quoted or not, is NULL.
    """
    _, schema = SOURCES[source]
    header = csv_io.read_header(spark, path)
    require_columns(header, schema, path)
    in_file = StructType([schema[c] if c in schema.names else StructField(c, StringType()) for c in header])
    rows = csv_io.read_csv(spark, path, in_file)
    text = {f.name for f in schema if f.dataType == StringType()}
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in schema.names])
