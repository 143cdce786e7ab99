"""Ingestion, transformation and analysis of web shop orders on Apache Spark."""

__version__ = "0.1.0"
