"""Ingestion, warehousing and analysis of vehicle trips on Apache Spark."""

__version__ = "0.1.0"
