"""Output sinks: keyed tables in Parquet directories or a SQL database."""
