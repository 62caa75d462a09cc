"""Batch jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write tables also take a `target` directory, which defaults to a new scratch directory.
The `.sql` file next to each job is a DuckDB reference query that the tests compare it against.
"""
