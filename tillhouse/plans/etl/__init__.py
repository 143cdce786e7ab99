"""The bronze-silver-gold ETL pipeline, including lookup tables, schema evolution and one-off migrations."""
