"""Type 2 slowly changing dimension (SCD2) history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_scd2_history(
    observations: DataFrame, key_col: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `tracked_cols` into one SCD2 record.

    Each record has a `version`, `valid_from` and `valid_to`. `observations` must be deduplicated
    by key and time, which bounds each window partition by the number of distinct times. Null times
    sort first, and `tracked_cols` are compared with null-safe equality.
    """
    window = Window.partitionBy(key_col).orderBy(time_col)
    tracked_values = F.struct(*tracked_cols)
    is_new_version = ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window))
    flagged_df = observations.withColumn("is_new", is_new_version)
    return flagged_df.filter("is_new").select(
        key_col,
        F.row_number().over(window).cast("bigint").alias("version"),
        *tracked_cols,
        F.col(time_col).alias("valid_from"),
        F.lead(time_col).over(window).alias("valid_to"),
    )
