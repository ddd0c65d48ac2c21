"""Ingestion jobs that clean and stage source files and load them into the warehouse."""
