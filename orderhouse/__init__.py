"""orderhouse: a Spark warehouse for food-delivery orders.

Raw order, customer, rider and restaurant extracts are loaded with declared
schemas (raw), exposed as pass-through views (bronze), validated, cleaned and
deduplicated into one row per order (silver), and published as an order fact
plus three dimensions with lifetime metrics and tiers (gold).  Every step is a
function from DataFrames to DataFrames built from Spark's built-in operators,
so Catalyst plans and Tungsten executes the whole pipeline on the cluster.
"""

from orderhouse.config import DEFAULT_AS_OF, PipelineConfig

__all__ = ["DEFAULT_AS_OF", "PipelineConfig"]
