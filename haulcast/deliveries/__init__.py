"""Delivery analytics: ingestion, running totals, rankings, profiles and data quality."""
