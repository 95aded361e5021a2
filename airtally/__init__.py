"""Batch and streaming analytics over airline on-time records, built on PySpark."""

__version__ = "0.1.0"
