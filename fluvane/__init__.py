"""Respiratory surveillance on Spark: loads, marts, data tests, streams and forecasts."""

__version__ = "0.1.0"
