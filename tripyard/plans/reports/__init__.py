"""Reports on regions, datasources and demand over time."""
