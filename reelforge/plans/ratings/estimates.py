"""Approximate rating statistics, computed from mergeable per-task sketches and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import extract_film_genres, films
from reelforge.functions.dates import MAX_EPOCH, epoch_to_date, epoch_to_day_number
from reelforge.functions.sketches import estimate_distinct_count, build_hll_sketch
from reelforge.functions.subtotals import with_total, year_periods
from reelforge.operators.joins import join_spread
from reelforge.sources.tables import FILM_METADATA, FILM_RATINGS

AGE_QUANTILES = {"p10_days": 0.1, "p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# A film is a heavy hitter if it has at least 1 / HEAVY_HITTER_ONE_IN of all ratings.
HEAVY_HITTER_ONE_IN = 1_000


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre and year; 'all' marks a rollup across genres or years.

    Yearly HLL sketches are merged for the totals, avoiding a second scan of the ratings.
    """
    ratings = FILM_RATINGS.read(spark, data_dir).filter(
        F.col("user_id").isNotNull() & F.col("rated_epoch").between(0, MAX_EPOCH)
    )
    genres = extract_film_genres(FILM_METADATA.read(spark, data_dir))
    yearly_sketches = (
        join_spread(ratings, genres, ["movie_id"], spread_by=["ord"], how="left")
        .withColumn("year", F.year(epoch_to_date(F.col("rated_epoch"))))
        .withColumn("genre", F.explode(with_total(F.col("genres"))))
        .groupBy("genre", "year")
        .agg(
            F.count("*").alias("ratings"),
            build_hll_sketch(F.col("user_id")).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn("period", F.explode(year_periods(F.col("year"))))
        .groupBy("genre", "period")
        .agg(
            F.sum("ratings").alias("ratings"),
            estimate_distinct_count(F.hll_union_agg("sketch"), F.sum("ratings")).alias(
                "raters"
            ),
        )
    )


def approx_rating_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the days between a film's release and its ratings, per release year."""
    ratings = FILM_RATINGS.read(spark, data_dir).filter(F.col("rated_epoch") > 0)
    release_dates = films(FILM_METADATA.read(spark, data_dir), "release_date").dropna()
    releases = release_dates.selectExpr(
        "id AS movie_id",
        "year(release_date) AS release_year",
        "unix_date(release_date) AS day",
    )
    age_days = epoch_to_day_number(F.col("rated_epoch")) - F.col("day")
    quantiles = F.percentile_approx(
        age_days, list(AGE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_spread(ratings, releases, ["movie_id"], spread_by=["ord"])
        .groupBy("release_year")
        .agg(
            F.count("*").alias("ratings"),
            *[quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES)],
        )
    )


def approx_most_rated_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters that skew joins: films with at least 0.1% of all ratings.

    The counts are exact. Merging partial counts is distributed across executors, whereas
    frequent-item sketches would have to be merged in a single task.
    """
    ratings = FILM_RATINGS.read(spark, data_dir).filter(F.col("movie_id").isNotNull())
    return (
        ratings.groupBy("movie_id")
        .agg(F.count("*").alias("estimated_ratings"))
        .withColumn("total_ratings", ratings.agg(F.count("*")).scalar())
        .filter(
            F.col("estimated_ratings") * HEAVY_HITTER_ONE_IN >= F.col("total_ratings")
        )
    )
