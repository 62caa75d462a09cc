"""Spearman's rank correlation between columns, computed from exact ranks."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.columns import quoted, string_array
from reelforge.operators.joins import join_spread
from reelforge.operators.ordering import with_running_sums
from reelforge.sinks.scratch import stage

# `whole` distinguishes large integers that become equal when cast to double.
_VALUE_COLUMNS = ["column", "value", "whole"]


def compute_rank_correlations(
    df: DataFrame, row_id_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the Spearman `correlation` for each column pair, with `column_a` < `column_b`.

    Only rows where both columns are non-null are ranked, and `rows` holds their count. Ties get
    their average rank. The correlation is null unless both columns vary over those rows. `df` is
    scanned several times, so it should be materialised.
    """
    column_names = sorted(columns)
    index_pairs = [list(pair) for pair in combinations(range(len(column_names)), 2)]
    pair = F.explode(F.lit(index_pairs)).alias("pair")
    index_a = F.col("pair")[0]
    index_b = F.col("pair")[1]
    ranks = F.col("ranks")
    paired_df = _ranks(df, row_id_col, column_names).select(pair, ranks)
    paired_df = paired_df.select(
        "pair", ranks[index_a][index_b].alias("a"), ranks[index_b][index_a].alias("b")
    )
    correlations = (
        paired_df.dropna()
        .groupBy("pair")
        .agg(F.count("*").alias("rows"), _pearson_correlation("a", "b"))
    )
    all_pairs = df.sparkSession.range(1, numPartitions=1).select(pair)
    return all_pairs.join(correlations, "pair", "left").select(
        string_array(column_names)[index_a].alias("column_a"),
        string_array(column_names)[index_b].alias("column_b"),
        F.zeroifnull("rows").alias("rows"),
        "correlation",
    )


def _ranks(df: DataFrame, row_id_col: str, column_names: Sequence[str]) -> DataFrame:
    """Compute each row's ranks for every column pair, up to a constant offset.

    `ranks[a][b]` is the rank by column a among rows where column b is non-null. Only distinct
    values are sorted, once for all pairs, so ties add no sorting cost.
    """
    columns = [F.col(quoted(name)) for name in column_names]
    value_structs = [
        F.struct(
            F.lit(index).alias("column"),
            (column.cast("double") + 0.0).alias("value"),
            F.zeroifnull(column.try_cast("bigint")).alias("whole"),
        )
        for index, column in enumerate(columns)
    ]
    non_null_mask = F.array(*map(F.isnotnull, columns)).alias("known")
    unpivoted_df = df.select(
        F.col(quoted(row_id_col)).alias("row"),
        non_null_mask,
        F.inline(F.array(*value_structs)),
    )
    unpivoted_df = unpivoted_df.filter(F.col("value").isNotNull())

    count_cols = [f"with_{index}" for index in range(len(column_names))]
    value_counts = unpivoted_df.groupBy(*_VALUE_COLUMNS).agg(
        *[
            F.count_if(F.col("known")[index]).alias(name)
            for index, name in enumerate(count_cols)
        ]
    )
    cumulative_df = with_running_sums(
        stage(value_counts, "tied-values"), _VALUE_COLUMNS, count_cols, "so_far"
    )
    average_ranks = F.zip_with(
        "so_far", F.array(*count_cols), lambda cumulative, ties: cumulative - ties / 2
    )
    lookup = stage(
        cumulative_df.select(*_VALUE_COLUMNS, average_ranks.alias("ranks")),
        "value-ranks",
    )
    ranks_by_column = F.map_from_entries(F.collect_list(F.struct("column", "ranks")))
    ranked_df = join_spread(
        unpivoted_df.drop("known"), lookup, _VALUE_COLUMNS, spread_by=["row"]
    )
    return ranked_df.groupBy("row").agg(ranks_by_column.alias("ranks"))


def _pearson_correlation(a: str, b: str) -> Column:
    """Return the Pearson correlation, or null if either column is constant.

    Compares min and max because rounding error can give a constant column a non-zero variance.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.sqrt(F.var_pop(a) * F.var_pop(b)))
    return F.when(both_vary, coefficient).alias("correlation")
