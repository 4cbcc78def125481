"""Prepare, profile and model laboratory blood panels with Apache Spark."""

__version__ = "0.1.0"
