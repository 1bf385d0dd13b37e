"""Models over the warehouse, trained with Spark ML on the cluster."""
