"""Correlations between the numeric metrics of the merged films."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.ratings import get_latest_ratings
from reelforge.operators.correlation import compute_rank_correlations
from reelforge.plans.movies.merging import build_deduplicated_movies
from reelforge.sinks.scratch import stage
from reelforge.sources.tables import FILM_RATINGS

# Movie metrics, followed by aggregates of the movie's latest ratings.
METRIC_COLUMNS = (
    "budget",
    "revenue",
    "runtime",
    "popularity",
    "vote_average",
    "vote_count",
    "raters",
    "mean_rating",
)


def film_figure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise rank correlations between the columns in `METRIC_COLUMNS`.

    Each pair uses only films where both metrics are positive. If the metadata's `vote_average`
    does not correlate with the users' `mean_rating`, ratings are joined to the wrong films.
    """
    rating_stats = (
        get_latest_ratings(FILM_RATINGS.read(spark, data_dir))
        .groupBy(F.col("movie_id").alias("kaggle_id"))
        .agg(F.count("*").alias("raters"), F.avg("rating").alias("mean_rating"))
    )
    movies = build_deduplicated_movies(spark, data_dir).join(
        rating_stats, "kaggle_id", "left"
    )
    positive_values = [
        F.when(F.col(name) > 0, F.col(name)).alias(name) for name in METRIC_COLUMNS
    ]
    metrics = stage(movies.select("kaggle_id", *positive_values), "film-figures")
    return compute_rank_correlations(metrics, "kaggle_id", METRIC_COLUMNS).select(
        F.col("column_a").alias("figure_a"),
        F.col("column_b").alias("figure_b"),
        F.col("rows").alias("films"),
        F.round("correlation", 9).alias("rank_correlation"),
    )
