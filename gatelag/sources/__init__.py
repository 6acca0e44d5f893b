"""Ingestion jobs that parse downloaded CSV files and saved HTML reports into tables."""
