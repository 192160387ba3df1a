"""Sources and sinks: Parquet, CSV, relational databases and stored tables."""
