"""Descriptive analytics: raw play profiling and dashboard metrics."""
