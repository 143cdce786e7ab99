"""Fraud detection rules for customers and orders, and customer link analysis."""
