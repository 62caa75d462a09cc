"""Job reporting: summaries are logged, and full details are written to tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.columns import string_map
from reelforge.sinks.targets import Target

log = logging.getLogger("reelforge")


def quarantine(target: Target, table_name: str, rejected_df: DataFrame) -> int:
    """Write rejected rows to `table_name`, then log and return the row count."""
    count = target.replace(table_name, rejected_df).count()
    if count:
        log.warning("%d rows set aside in table %s", count, table_name)
    return count


def build_counts_table(
    spark: SparkSession, counts: Mapping[str, int], label_col: str, count_col: str
) -> DataFrame:
    """Convert a small mapping of counts to a DataFrame with columns `label_col` and `count_col`."""
    entries = F.explode(string_map({key: str(count) for key, count in counts.items()}))
    counts_df = spark.range(1, numPartitions=1).select(
        entries.alias(label_col, count_col)
    )
    return counts_df.withColumn(count_col, F.col(count_col).cast("bigint"))


def report_conversions(audit_df: DataFrame) -> dict[str, int]:
    """Log and return conversion failure counts from an audit with one row per column."""
    failures = {}
    for row in audit_df.collect():
        failures[row.column_name] = row.failed
        if row.failed:
            message = "%d values of %s do not convert, such as %r"
            log.warning(message, row.failed, row.column_name, row.first_bad_value)
    return failures
