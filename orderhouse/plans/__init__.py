"""Composed models: silver clean orders, the gold fact and dimensions, and the
reports built on them."""
