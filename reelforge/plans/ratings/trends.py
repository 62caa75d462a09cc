"""Rating trends and spike detection.

Ratings are pre-aggregated by film and period, so each window partition has one row per period
regardless of the film's rating count. Timestamps beyond year 9999, such as milliseconds
interpreted as seconds, are still grouped into their own days and months.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.catalog.ratings import HALF_STARS, filter_valid_ratings
from reelforge.functions.dates import epoch_to_extended_date
from reelforge.sources.tables import FILM_RATINGS

# A spike is a day with at least MIN_SPIKE_RATINGS ratings and more than SPIKE_FACTOR times the
# mean daily count over the previous LOOKBACK_DAYS.
MIN_SPIKE_RATINGS = 10
SPIKE_FACTOR = 5
LOOKBACK_DAYS = 28


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's monthly and cumulative rating count and mean, by UTC month."""
    month_start = F.trunc(epoch_to_extended_date(F.col("rated_epoch")), "month").alias(
        "month_start"
    )
    monthly_totals = (
        filter_valid_ratings(FILM_RATINGS.read(spark, data_dir))
        .groupBy("movie_id", month_start)
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars"))
    )
    running_window = Window.partitionBy("movie_id").orderBy(
        F.asc_nulls_last("month_start")
    )
    return monthly_totals.select(
        "movie_id",
        "month_start",
        "ratings",
        (F.col("stars") / F.col("ratings")).alias("mean_rating"),
        F.sum("ratings").over(running_window).alias("running_ratings"),
        (
            F.sum("stars").over(running_window) / F.sum("ratings").over(running_window)
        ).alias("running_mean"),
    )


def rating_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each film's daily rating count and report their share of extreme ratings."""
    is_extreme = F.col("rating").isin(HALF_STARS[0], HALF_STARS[-1])
    daily_stats = (
        filter_valid_ratings(FILM_RATINGS.read(spark, data_dir))
        .filter(F.col("rated_epoch") > 0)
        .groupBy(
            "movie_id", epoch_to_extended_date(F.col("rated_epoch")).alias("rating_day")
        )
        .agg(
            F.count("*").alias("ratings"),
            F.avg("rating").alias("mean_rating"),
            F.avg(is_extreme.cast("int")).alias("extreme_share"),
        )
        .filter(F.col("rating_day").isNotNull())
    )
    window = Window.partitionBy("movie_id").orderBy(F.unix_date("rating_day"))
    prior_count = F.coalesce(
        F.sum("ratings").over(window.rangeBetween(-LOOKBACK_DAYS, -1)), F.lit(0)
    )
    key_cols = ["movie_id", "rating_day"]
    ratings = F.col("ratings")
    return (
        daily_stats.withColumn("prior_ratings", prior_count)
        .filter(ratings >= MIN_SPIKE_RATINGS)
        .filter(LOOKBACK_DAYS * ratings > SPIKE_FACTOR * F.col("prior_ratings"))
        .select(*key_cols, "ratings", "prior_ratings", "mean_rating", "extreme_share")
    )
