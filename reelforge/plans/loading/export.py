"""Export ratings enriched with film attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.movies import build_movies_table
from reelforge.functions.dates import epoch_to_date
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.operators.joins import join_spread
from reelforge.plans.movies.merging import read_cleaned_sources
from reelforge.sinks.scratch import stage
from reelforge.sinks.targets import folder_target
from reelforge.sources.tables import FILM_RATINGS

FILM_ATTRIBUTE_COLUMNS = ("imdb_id", "title", "release_date", "budget", "director")


def export_enriched_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all ratings with film attributes to `enriched_ratings`, partitioned by rating year.

    Films are deduplicated by ID, keeping the first row, so the join cannot duplicate ratings.
    Returns the table read back from the target.
    """
    movies = build_movies_table(*read_cleaned_sources(spark, data_dir), "ord_metadata")
    attributes = movies.selectExpr(
        "kaggle_id AS movie_id", "ord_metadata", *FILM_ATTRIBUTE_COLUMNS
    )
    # Stage the lookup table so Spark knows its size early enough to avoid shuffling the ratings.
    films = stage(
        deduplicate_keep_first(attributes, ["movie_id"], ["ord_metadata"]), "film-facts"
    )
    ratings = FILM_RATINGS.read(spark, data_dir)
    rated_year = F.year(epoch_to_date(F.col("rated_epoch"))).alias("rated_year")
    enriched = join_spread(
        ratings, films, ["movie_id"], spread_by=["ord"], how="left"
    ).select(
        "ord", "user_id", "movie_id", "rating", rated_year, *FILM_ATTRIBUTE_COLUMNS
    )
    sink = folder_target(spark, target)
    return sink.replace("enriched_ratings", enriched, partition_by=["rated_year"])
