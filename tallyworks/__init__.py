"""Spark analytics for web-server access logs and population registers."""

__version__ = "0.1.0"
