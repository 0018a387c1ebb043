"""Spark jobs for a data lake of ride trips, business reviews and message streams."""

__version__ = "0.1.0"
