"""Budgets and revenues of the merged films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import genre_names
from reelforge.functions.subtotals import with_total, year_periods
from reelforge.operators.ordering import compute_exact_median
from reelforge.plans.movies.merging import build_deduplicated_movies
from reelforge.sinks.scratch import stage


def genre_year_finances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total budget, total revenue and exact median return by genre and release year.

    Includes only films with a release date and a positive budget and revenue. Rows with genre or
    period 'all' are subtotals, which count each film once even if it has multiple genres.
    """
    movies = build_deduplicated_movies(spark, data_dir).filter(
        "release_date IS NOT NULL AND budget > 0 AND revenue > 0"
    )
    finances = stage(
        movies.withColumn("genre", F.explode(with_total(genre_names())))
        .withColumn("period", F.explode(year_periods(F.year("release_date"))))
        .select("genre", "period", "kaggle_id", "budget", "revenue"),
        "film-finances",
    )
    group_keys = ["genre", "period"]
    totals = finances.groupBy(*group_keys).agg(
        F.count("*").alias("films"),
        F.sum("budget").alias("total_budget"),
        F.sum("revenue").alias("total_revenue"),
    )
    returns = finances.withColumn("return", F.col("revenue") / F.col("budget"))
    medians = compute_exact_median(
        returns, group_keys, "return", "median_return", spread_by="kaggle_id"
    )
    return totals.join(medians, group_keys)
