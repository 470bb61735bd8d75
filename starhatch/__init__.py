"""Spark jobs that turn a catalog of nested JSON records into a star schema and data marts."""

__version__ = "0.1.0"
