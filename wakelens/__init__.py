"""Spark jobs for AIS vessel tracks and image collections."""

__version__ = "0.1.0"
