"""Data sources and sinks: the shop's input tables, topics, and the Parquet tables that jobs maintain."""
