"""Column profiling reports. Each scans the table once, regardless of the number of columns."""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, StructField

from reelforge.functions.columns import hash_if_long, quoted, string_array
from reelforge.operators.joins import join_spread
from reelforge.operators.pivot import build_aggregate_report
from reelforge.sinks.scratch import stage

SPARSITY_THRESHOLD = Fraction(9, 10)


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, computed in a single action."""
    counts = [df.agg(F.lit(name), F.count("*")) for name, df in tables.items()]
    return dict(reduce(DataFrame.union, counts).collect())


def count_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with `column_name`, `total_rows` and `null_rows`."""
    total_rows = F.count("*")
    metrics_by_column = {
        name: {
            "total_rows": total_rows,
            "null_rows": total_rows - F.count(quoted(name)),
        }
        for name in df.columns
    }
    return build_aggregate_report(df, "column_name", metrics_by_column)


def with_sparsity_check(
    null_counts: DataFrame, threshold: Fraction = SPARSITY_THRESHOLD
) -> DataFrame:
    """Add a `kept` flag that is true when a column's null ratio is strictly below `threshold`."""
    null_rows = F.col("null_rows")
    total_rows = F.col("total_rows")
    return null_counts.withColumn(
        "kept", null_rows * threshold.denominator < total_rows * threshold.numerator
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` of each distinct value, including null, per `column_name`.

    `items` holds the value as a string array, with scalars wrapped in a single-element array.
    """
    arrays_df = df.selectExpr(*[_as_items(df.schema[name]) for name in columns])
    unpivoted = arrays_df.unpivot(
        [], [quoted(name) for name in columns], "column_name", "items"
    )
    return unpivoted.groupBy("column_name", "items").agg(
        F.count("*").alias("row_count")
    )


def _as_items(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, ArrayType):
        return f"CAST({name} AS array<string>) AS {name}"
    # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
    value = (
        f"{name} + 0" if isinstance(field.dataType, DoubleType | FloatType) else name
    )
    return f"IF({name} IS NULL, NULL, array(CAST({value} AS string))) AS {name}"


def with_frequency_rank(value_counts: DataFrame) -> DataFrame:
    """Add `frequency_rank`: 1 plus the number of more frequent values in the same column.

    The window runs over a column's distinct counts, so it holds at most sqrt(2n) rows for n
    source rows.
    """
    value_counts = stage(value_counts, "value-counts")
    join_keys = ["column_name", "row_count"]
    ranks = (
        value_counts.groupBy(*join_keys)
        .agg(F.count("*").alias("tied"))
        .selectExpr(
            *join_keys,
            "1 - tied + sum(tied) OVER (PARTITION BY column_name ORDER BY row_count DESC)"
            " AS frequency_rank",
        )
    )
    ranked = join_spread(value_counts, ranks, join_keys, spread_by=["items"])
    return ranked.select(*value_counts.columns, "frequency_rank")


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return `distinct_values` (including null), `null_rows` and `is_constant` per column."""
    zero_counts = df.sparkSession.range(1).select(
        F.explode(string_array(df.columns)).alias("column_name"),
        F.lit(0).alias("row_count"),
    )
    row_count = F.col("row_count")
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    hashed = df.withColumns(
        {name: hash_if_long(F.col(quoted(name))) for name in string_columns}
    )
    return (
        count_values(hashed, df.columns)
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.count_if(row_count > 0).alias("distinct_values"),
            F.sum(F.when(F.col("items").isNull(), row_count)).alias("null_rows"),
        )
        .withColumn("is_constant", F.col("distinct_values") == 1)
    )


def audit_conversions(
    df: DataFrame, conversions: Mapping[str, Callable[[Column], Column]], order: str
) -> DataFrame:
    """Report `missing`, `failed` and `converted` counts and the first failure per string column.

    A conversion fails when it returns null for a non-null input.
    """
    flagged = df.withColumns(
        {
            f"_failed_{name}": F.col(name).isNotNull() & convert(F.col(name)).isNull()
            for name, convert in conversions.items()
        }
    )

    def build_metrics(name: str) -> dict[str, Column]:
        has_failed = F.col(f"_failed_{name}")
        failed_at = F.when(has_failed, F.col(order))
        return {
            "missing": F.count("*") - F.count(name),
            "failed": F.count_if(has_failed),
            "converted": F.count(name) - F.count_if(has_failed),
            f"first_bad_{order}": F.min(failed_at),
            "first_bad_value": F.min_by(name, failed_at),
        }

    return build_aggregate_report(
        flagged, "column_name", {name: build_metrics(name) for name in conversions}
    )
