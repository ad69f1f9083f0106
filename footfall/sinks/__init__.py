"""Output sinks: Parquet tables, database tables and the console."""
