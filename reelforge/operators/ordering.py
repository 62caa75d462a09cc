"""Global ordering operations that avoid a single-partition sort.

Rows are range-partitioned by sort key into ranges of similar size. A window function runs within
each range, and the contribution of preceding ranges comes from a table with one row per range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelforge.functions.columns import with_pushdown_barrier
from reelforge.session import get_shuffle_partitions

# Caps the size of the per-range table, which is aggregated in a single task and broadcast.
MAX_RANGES = 32_768
_ROWS_PER_RANGE = 1_000_000
_SAMPLES_PER_RANGE = 8
_MAX_DIRECT_TOP_K_ROWS = 100


def with_position(
    df: DataFrame, order: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, 0-based row number, ascending by the unique key `order`.

    The key is scanned several times, so `df` should be a stored or staged table. A bigint key
    with no gaps is simply offset by its minimum, which avoids a shuffle.
    """
    if [dict(df.dtypes)[column] for column in order] == ["bigint"]:
        key = F.col(order[0])
        row_count, key_count, min_key, max_key = df.agg(
            F.count("*"), F.count(key), F.min(key), F.max(key)
        ).first()
        if key_count and row_count == key_count == max_key - min_key + 1:
            return df.withColumn(output_col, key - min_key)
    ranged_df = _with_prefix_aggregates(
        _with_range_id(df, order), [F.count("*")], F.sum
    )
    position_in_range = (
        F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    )
    position = F.zeroifnull(F.col("_carry")[0]) + position_in_range
    return ranged_df.withColumn(output_col, position).drop("_range", "_carry")


def with_running_max(
    df: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of `value_col` by `order`, including the current row."""
    ranged_df = _with_prefix_aggregates(
        _with_range_id(df, order), [F.max(value_col)], F.max
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max = F.greatest(F.col("_carry")[0], F.max(value_col).over(window))
    return ranged_df.withColumn(output_col, running_max).drop("_range", "_carry")


def with_running_sums(
    df: DataFrame, order: Sequence[str], value_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add an array of the running sums of `value_cols` by `order`, including the current row."""
    ranged_df = _with_prefix_aggregates(
        _with_range_id(df, order), [F.sum(column) for column in value_cols], F.sum
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = [
        F.zeroifnull(F.col("_carry")[index]) + F.zeroifnull(F.sum(column).over(window))
        for index, column in enumerate(value_cols)
    ]
    return ranged_df.withColumn(output_col, F.array(*running_sums)).drop(
        "_range", "_carry"
    )


def compute_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Compute the exact median of the non-null values per key, regardless of group size.

    Per-range counts locate the ranges containing a key's middle rows, and only those are sorted.
    `spread_by` is a tie-breaker column that varies between rows, so ties can span several ranges.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    values_df = non_null_df.select(F.struct(*keys).alias("_key"), value_col, spread_by)
    ranged_df = _with_range_id(values_df, values_df.columns)
    partition_cols = ["_key", "_range"]
    key_window = Window.partitionBy("_key")
    row_count = F.col("_rows")
    offset = F.col("_before")
    median_position = F.col("_centre")
    median_ranges = (
        ranged_df.groupBy(*partition_cols)
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_before", F.sum(row_count).over(key_window.orderBy("_range")) - row_count
        )
        .withColumn("_centre", (F.sum(row_count).over(key_window) - 1) / 2)
        .filter(
            (offset <= F.ceil(median_position))
            & (offset + row_count > F.floor(median_position))
        )
    )
    position = (
        offset
        + F.row_number().over(Window.partitionBy(*partition_cols).orderBy(value_col))
        - 1
    )
    return (
        ranged_df.join(median_ranges, partition_cols)
        .withColumn("_is_middle", F.abs(position - median_position) < 1)
        .filter("_is_middle")
        .groupBy("_key")
        .agg(F.avg(value_col).alias(output_col))
        .select("_key.*", output_col)
    )


def get_top_k_rows(df: DataFrame, order: str, k: int) -> DataFrame:
    """Return the `k` rows with the smallest values of the unique key `order`.

    A naive top-k sends `k` rows from every task to a single task, so for large `k` the keys are
    first hashed into buckets. The k-th smallest bucket minimum is an upper bound that keeps about
    1.4 * `k` rows. As a literal, it also lets the scan skip row groups.
    """
    if k > _MAX_DIRECT_TOP_K_ROWS:
        bucket_minima = df.groupBy(F.pmod(F.xxhash64(order), 2 * k)).agg(
            F.min(order).alias(order)
        )
        smallest_minima = bucket_minima.orderBy(order).limit(k)
        num_minima, upper_bound = smallest_minima.agg(
            F.count("*"), F.to_json(F.array(F.max(order)))
        ).first()
        if num_minima == k:
            bound_schema = ArrayType(df.schema[order].dataType)
            df = df.filter(
                F.col(order) <= F.from_json(F.lit(upper_bound), bound_schema)[0]
            )
    return df.orderBy(order).limit(k)


def slice_rows(df: DataFrame, order: str, start: int, stop: int) -> DataFrame:
    """Return the rows at positions `start` to `stop - 1`, with a `position` column.

    The first `stop` rows are numbered in a single task, so use `with_position` for millions.
    """
    position = F.row_number().over(Window.orderBy(order)).cast("bigint") - 1
    numbered_df = get_top_k_rows(df, order, stop).withColumn("position", position)
    return numbered_df.filter(F.col("position") >= start)


def head_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """Return the first `n` rows, with a `position` column."""
    return slice_rows(df, order, 0, n)


def tail_rows(df: DataFrame, order: str, n: int) -> DataFrame:
    """Return the last `n` rows with their `position` in the full table. Intended for small `n`."""
    reverse_row_number = F.row_number().over(Window.orderBy(F.desc(order)))
    row_count = df.agg(F.count("*")).scalar()
    return (
        df.orderBy(F.desc(order))
        .limit(n)
        .withColumn("position", row_count - reverse_row_number)
    )


def _with_range_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `_range`, the number of range boundaries at or before each row, using binary search.

    Each search step is a separate column expression holding only the boundaries at that depth.
    """
    boundaries = _sample_range_boundaries(df, order)
    boundaries_schema = ArrayType(df.select(*order).schema)
    sort_key = F.struct(*order)
    node_index = F.col("_range")
    df = df.withColumn("_range", F.lit(0))
    for stride in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        level_boundaries = F.from_json(
            F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"),
            boundaries_schema,
        )
        branch = F.when(F.get(level_boundaries, node_index) <= sort_key, 1).otherwise(0)
        df = with_pushdown_barrier(df, "_range", 2 * node_index + branch)
    return df


def _sample_range_boundaries(df: DataFrame, order: Sequence[str]) -> list[str]:
    """Return sorted, JSON-encoded boundary keys that split the table into similar-sized ranges.

    The keys are sampled randomly, which only affects balance. They are collected before any row is
    assigned, so range assignment is stable across task retries.
    """
    row_count = max(df.count(), 1)
    num_ranges = min(
        max(4 * get_shuffle_partitions(df.sparkSession), row_count // _ROWS_PER_RANGE),
        MAX_RANGES,
    )
    keys = df.select(*order)
    sampled_keys = keys.sample(
        fraction=min(1.0, _SAMPLES_PER_RANGE * num_ranges / row_count), seed=0
    )
    sorted_keys = F.sort_array(F.collect_list(F.struct(*order)))
    boundaries = F.filter(sorted_keys, lambda _, index: index % _SAMPLES_PER_RANGE == 0)
    return sampled_keys.agg(
        F.transform(boundaries, lambda boundary: F.to_json(boundary))
    ).first()[0]


def _with_prefix_aggregates(
    ranged_df: DataFrame,
    aggregates: Sequence[Column],
    combine_func: Callable[[Column], Column],
) -> DataFrame:
    """Add the array `_carry`: each aggregate over all preceding ranges, null in the first range."""
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_aggregates = ranged_df.groupBy("_range").agg(
        F.array(*aggregates).alias("summaries")
    )
    prefix_exprs = [
        combine_func(F.col("summaries")[index]).over(preceding_window)
        for index in range(len(aggregates))
    ]
    prefix_df = range_aggregates.select(
        "_range", F.array(*prefix_exprs).alias("_carry")
    )
    return ranged_df.join(F.broadcast(prefix_df), "_range", "left")
