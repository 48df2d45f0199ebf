"""Engagement analytics for music play logs, as Spark DataFrame operators and jobs."""

__version__ = "0.1.0"
