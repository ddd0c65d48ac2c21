"""Readers and writers for input tables, CSV deliveries, persisted tables and SQL databases."""
