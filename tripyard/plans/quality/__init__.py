"""Data quality checks on incoming data: validity, duplicates and timeliness."""
