"""Silver layer: validated, cleaned, deduplicated orders, one row per order id."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderhouse.config import PipelineConfig
from orderhouse.functions.calendar import calendar_columns
from orderhouse.operators.cleaning import cleaned_columns, is_valid
from orderhouse.operators.dedup import keep_latest
from orderhouse.schemas import CLEAN_ORDER_COLUMNS


def valid_orders(orders: DataFrame, cfg: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Raw rows with all three raw keys and a known time not after ``as_of``."""
    return orders.filter(is_valid(cfg.as_of))


def clean_rows(raw: DataFrame, cfg: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Clean raw rows one by one and add calendar parts (no filtering)."""
    cols = {**cleaned_columns(cfg.cities), **calendar_columns("order_datetime")}
    extra = [c for c in raw.columns if c not in cols and c not in _RAW_ONLY]
    return raw.select(*[cols[c].alias(c) for c in CLEAN_ORDER_COLUMNS], *extra)


_RAW_ONLY = {
    "order_id",
    "order_datetime",
    "customer_id",
    "rider_id",
    "restaurant_id",
    "city",
    "cuisine_type",
    "item_count",
    "order_total",
    "delivery_fee",
    "payment_method",
    "delivery_status",
    "customer_rating",
}


def clean_orders(orders: DataFrame, cfg: PipelineConfig = PipelineConfig()) -> DataFrame:
    """Silver clean orders.

    Invalid rows are dropped first, so a future-dated copy never displaces a
    valid row; the latest valid row of each order id wins (ties on time go to
    the higher clamped total); the winner is then cleaned and given calendar
    parts.  Cleaning is row-wise, so deduplicating raw rows first and cleaning
    the winners gives the same rows as the reverse, on far fewer rows.
    """
    winners = keep_latest(valid_orders(orders, cfg))
    return clean_rows(winners, cfg)
