"""Metrics for the dashboard charts."""
