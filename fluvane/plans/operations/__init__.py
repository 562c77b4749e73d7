"""Warehouse operations: ingestion, mart builds, maintenance and monitoring reports."""
