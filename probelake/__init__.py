"""Spark jobs that turn probe measurements of messaging apps into a lake, an index and reports."""

__version__ = "0.1.0"
