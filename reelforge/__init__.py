"""Spark jobs that turn scraped film pages, metadata exports and ratings into a film warehouse."""

__version__ = "0.1.0"
