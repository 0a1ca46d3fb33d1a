"""Data sources and sinks: input tables, CSV files, HTML exports and stored tables."""
