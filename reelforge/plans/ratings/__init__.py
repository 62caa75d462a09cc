"""Ratings jobs: data quality checks and aggregations by film, user and time."""
