"""Retail invoice analytics on Spark: from CSV exports to a star schema, reports and models."""

__version__ = "0.1.0"
