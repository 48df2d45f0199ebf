"""Monitoring for deployed models: batch statistics, drift, degradation and alerts."""
