"""Spark pipeline that trains, evaluates and saves a severity classifier from raw road accident reports."""

__version__ = "0.1.0"
