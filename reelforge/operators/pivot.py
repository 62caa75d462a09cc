"""Pivot and unpivot operations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.errors import ValidationError


def collect_pivot_values(df: DataFrame, pivot_col: str) -> list:
    """Collect the sorted, distinct, non-null values of `pivot_col`.

    Raises `ValidationError` rather than truncating if there are over `spark.sql.pivotMaxValues`.
    """
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = (
        df.select(pivot_col).dropna().distinct().orderBy(pivot_col).take(max_values + 1)
    )
    if len(rows) > max_values:
        raise ValidationError(
            f"{pivot_col} has over {max_values} distinct values, too many for one column each; "
            "raise spark.sql.pivotMaxValues to allow it"
        )
    return [row[0] for row in rows]


def count_by_group(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Count the non-null values of `value_col` per key, excluding rows with a null or NaN key."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.count(value_col).alias(output_col))
    )


def pivot_counts(
    counts: DataFrame, index_col: str, pivot_col: str, count_col: str, prefix: str
) -> DataFrame:
    """Pivot to one row per `index_col` and one `<prefix><value>` column per pivot value.

    Missing counts are filled with 0.
    """
    pivot_values = collect_pivot_values(counts, pivot_col)
    if not pivot_values:
        return counts.select(index_col).distinct()
    pivoted_df = counts.groupBy(index_col).pivot(pivot_col, pivot_values).sum(count_col)
    # Fill nulls under temporary column names, since Spark parses names like 0.5 as nested fields.
    filled_df = pivoted_df.toDF(
        index_col, *[f"_{i}" for i in range(len(pivot_values))]
    ).fillna(0)
    return filled_df.toDF(index_col, *[f"{prefix}{value}" for value in pivot_values])


def build_aggregate_report(
    df: DataFrame,
    label_col: str,
    aggregates_by_label: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Build a report with a fixed set of rows in a single pass, even if the input is empty.

    `aggregates_by_label` maps each `label_col` value to its row's aggregates, keyed by column name.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *[expr.alias(column) for column, expr in aggregates.items()],
        )
        for label, aggregates in aggregates_by_label.items()
    ]
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def unpivot_totals(
    totals: Sequence[DataFrame], label_col: str, value_col: str
) -> DataFrame:
    """Unpivot single-row aggregates into one row per column. Sums over empty input become 0."""
    unpivoted_dfs = [df.unpivot([], df.columns, label_col, value_col) for df in totals]
    return reduce(DataFrame.union, unpivoted_dfs).fillna(0)
