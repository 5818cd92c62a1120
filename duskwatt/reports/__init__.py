"""Totals, rankings and time series for loss analysis, billing and planning."""
