"""Load, validate and report on a restaurant chain's order data with Spark."""

__version__ = "0.1.0"
