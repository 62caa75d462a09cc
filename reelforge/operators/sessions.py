"""Sessionization of events by inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_sessions(intervals: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Merge each key's intervals that are at most `max_gap` apart into sessions.

    Input and output have `key`, `start`, `end` and `events`. An event is a zero-length interval.
    Intervals that start in the same time bucket of width `max_gap` always share a session, so they
    are pre-aggregated before the shuffle. The window therefore processes at most one row per key
    and bucket, regardless of the key's event count.
    """
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("events").alias("events"),
    ]
    buckets = intervals.groupBy(key, F.col("start") - F.pmod("start", max_gap)).agg(
        *aggregations
    )
    window = Window.partitionBy(key).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn("opens", F.col("start") - previous_max_end > max_gap)
    sessionized = flagged.withColumn("session", F.count_if("opens").over(window))
    return sessionized.groupBy(key, "session").agg(*aggregations).drop("session")
