"""Sources and sinks: raw Parquet tables, JSON Lines and CSV feeds, warehouse tables."""
