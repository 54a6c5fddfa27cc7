"""Cleaning, analysis and forecasting of hourly meter readings on Apache Spark."""

__version__ = "0.1.0"
