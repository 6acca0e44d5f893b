"""Batch pipeline stages from raw tables to merged departures, and the audits for each stage."""
