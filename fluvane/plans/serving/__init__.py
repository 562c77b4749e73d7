"""Serving tables and file exports for the dashboard."""
