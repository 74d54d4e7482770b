"""Data sources and sinks: data folders, CSV deliveries, the table store and databases."""
