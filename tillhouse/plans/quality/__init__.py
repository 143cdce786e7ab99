"""Data quality checks on the content and arrival of stored orders."""
