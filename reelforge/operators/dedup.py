"""Deduplication and top-N selection per key.

Each task reduces its rows map-side before the shuffle, so a hot key costs no more than any
other key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelforge.functions.columns import quoted


def deduplicate_keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key, sorted by `order`. Only identical rows may tie.

    Null keys form one group. `aggregates` are computed over all rows in each group and added as
    columns, replacing any existing columns with the same names.
    """
    return _deduplicate(df, keys, order, F.min_by, aggregates)


def keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key, sorted by `order`. See `deduplicate_keep_first` for details."""
    return _deduplicate(df, keys, order, F.max_by, aggregates)


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str, Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    # Use one aggregate per column so that Spark can prune unused columns.
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    columns = {
        name: agg_func(quoted(name), sort_key)
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in (columns | aggregates).items()]
    )


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with a 1-based row number in `place`.

    Spark applies the row number limit in each task before the shuffle (WindowGroupLimit),
    for `n` up to 1,000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    ranked_df = df.withColumn("place", row_number).filter(F.col("place") <= n)
    return ranked_df.withColumn("place", F.col("place").cast("bigint"))
