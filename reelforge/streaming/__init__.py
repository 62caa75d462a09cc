"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

These jobs accept arbitrarily late data, so they set no watermark. Each micro-batch maps to one
commit of the tables in `sinks.commits`, which makes batch replays idempotent.
"""
