"""Data quality and late-arrival reports for ratings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.catalog.metadata import films
from reelforge.catalog.ratings import is_valid_rating_value
from reelforge.functions.dates import epoch_to_day_number
from reelforge.operators.joins import join_spread
from reelforge.operators.ordering import with_running_max
from reelforge.sources.rating_lines import RATING_COLUMNS
from reelforge.sources.tables import FILM_METADATA, FILM_RATINGS

# Maximum lag in seconds (inclusive) for each lateness bucket. Larger lags fall into 'longer'.
LATENESS_THRESHOLDS_SECONDS = {
    "in_order": 0,
    "hour": 3_600,
    "day": 86_400,
    "month": 2_592_000,
}


def ratings_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings with nulls, invalid values, duplicates, unknown films or pre-release times.

    Ratings are scanned once and aggregated first by distinct row, then by (user, film) pair.
    """
    releases = films(FILM_METADATA.read(spark, data_dir), "release_date").selectExpr(
        "id AS movie_id", "unix_date(release_date) AS release_day", "true AS is_known"
    )
    ratings = FILM_RATINGS.read(spark, data_dir)
    enriched = join_spread(
        ratings, releases, ["movie_id"], spread_by=["ord"], how="left"
    )
    row_counts = enriched.groupBy(*RATING_COLUMNS, "release_day", "is_known").count()

    failure_conditions = {
        "null_user": F.isnull("user_id"),
        "null_movie": F.isnull("movie_id"),
        "null_rating": F.isnull("rating"),
        "null_time": F.isnull("rated_epoch"),
        "off_scale": ~is_valid_rating_value(),
        "unknown_film": F.isnotnull("movie_id") & F.isnull("is_known"),
        "before_release": epoch_to_day_number(F.col("rated_epoch"))
        < F.col("release_day"),
    }
    count = F.col("count")
    has_both_ids = F.isnotnull("user_id") & F.isnotnull("movie_id")
    checks = {
        name: F.sum(F.when(cond, count)) for name, cond in failure_conditions.items()
    }
    checks["repeated_line"] = F.sum(count - 1)
    checks["repeated_pair"] = F.when(has_both_ids, F.sum(count) - 1)
    aggregations = checks | {"total_rows": F.sum(count)}
    return (
        row_counts.groupBy("user_id", "movie_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in aggregations))
        .unpivot("total_rows", list(checks), "check_name", "failing")
        .select("check_name", "failing", "total_rows")
    )


def late_ratings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket ratings by their lag behind the maximum event time seen before they arrived.

    The shares indicate how long an incremental load must wait to see most of a period's ratings.
    """
    event_times = (
        FILM_RATINGS.read(spark, data_dir).select("ord", "rated_epoch").dropna()
    )
    lateness = F.lit("longer")
    for name, max_lag in reversed(LATENESS_THRESHOLDS_SECONDS.items()):
        lateness = F.when(F.col("lag") <= max_lag, name).otherwise(lateness)
    buckets = (
        with_running_max(event_times, ["ord"], "rated_epoch", "newest")
        .withColumn("lag", F.try_subtract("newest", "rated_epoch"))
        .groupBy(lateness.alias("lateness"))
        .agg(F.count("*").alias("ratings"), F.max("lag").alias("max_lag_seconds"))
    )
    global_window = (
        Window.partitionBy()
    )  # At most five buckets, so a single partition is safe.
    return buckets.withColumn(
        "share", F.col("ratings") / F.sum("ratings").over(global_window)
    )
