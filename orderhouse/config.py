"""Business constants and run parameters shared by every layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse clock used when a run does not pass its own.
DEFAULT_AS_OF = "2025-01-01 00:00:00"

# The eight delivery cities an order's city must match (ignoring case).
CITIES = (
    "Davao",
    "Cebu",
    "Manila",
    "Quezon City",
    "Iloilo",
    "Cagayan de Oro",
    "Zamboanga",
    "Bacolod",
)

# The nine restaurant cuisines.
CUISINES = (
    "Filipino",
    "BBQ & Grill",
    "Fast Food",
    "Chinese",
    "Japanese",
    "Korean",
    "Western",
    "Seafood",
    "Desserts",
)

# The five accepted payment methods.
PAYMENTS = ("GCash", "Maya", "Credit Card", "Cash on Delivery", "ShopeePay")

# Delivery outcomes with their share of generated orders, in percent.
STATUS_WEIGHTS = (
    ("Delivered", 70),
    ("Cancelled", 15),
    ("Failed Delivery", 10),
    ("Returned to Rider", 5),
)
STATUSES = tuple(s for s, _ in STATUS_WEIGHTS)

# Rider vehicle kinds.
VEHICLES = ("Motorcycle", "Bicycle", "E-bike")

# Delivery fees charged, in pesos.
DELIVERY_FEES = (29, 39, 49, 59, 69, 79)

UNKNOWN_CITY = "Unknown"


@dataclass(frozen=True)
class PipelineConfig:
    """Parameters of one warehouse run.

    ``as_of`` is the run's clock: orders placed after it are rejected, and
    recency measures count days up to it.  It is a wall-clock timestamp
    without a zone, so the session time zone never changes a result.
    """

    as_of: str = DEFAULT_AS_OF
    cities: tuple[str, ...] = CITIES
    vip_value: int = 10000
    regular_value: int = 3000
    elite_orders: int = 50
    elite_rating: str = "4.50"
    experienced_orders: int = 20
    experienced_rating: str = "3.50"
    top_rated_orders: int = 30
    top_rated_rating: str = "4.50"
    popular_orders: int = 15
    high_value_total: int = 500


def as_of_literal(as_of: str) -> Column:
    """The run's clock as a ``timestamp_ntz`` literal."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz").cast("date")
