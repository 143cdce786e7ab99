"""Batch jobs, grouped by domain. Each takes a SparkSession and the shop's data source, and returns a DataFrame."""
