"""Descriptive reports on departures: data quality, delay patterns, conditions and comparisons."""
