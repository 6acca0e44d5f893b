"""Flight-delay analytics on Spark: ingestion, cleaning, merging, reporting and prediction for departures."""

__version__ = "0.1.0"
