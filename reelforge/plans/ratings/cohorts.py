"""User cohort analysis by month of first rating."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.functions.dates import MAX_EPOCH, epoch_to_date
from reelforge.sources.tables import FILM_RATINGS


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the UTC month of their first rating.

    Includes every row with a user id and a timestamp from 1970 to 9999, regardless of film or
    rating. A timestamp of 0 means unknown and is excluded. Rows are pre-aggregated by user and
    month, so window partition size is bounded by the number of calendar months.
    """
    month = F.trunc(epoch_to_date(F.col("rated_epoch")), "month").alias("month")
    months_since = (_month_number("month") - _month_number("cohort_month")).alias(
        "months_since"
    )
    activity = (
        FILM_RATINGS.read(spark, data_dir)
        .filter(
            F.col("user_id").isNotNull() & F.col("rated_epoch").between(1, MAX_EPOCH)
        )
        .groupBy("user_id", month)
        .agg(F.count("*").alias("ratings"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_users"), F.sum("ratings").alias("ratings"))
    )
    # Every user is active in their cohort's first month, so the maximum is the cohort size.
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        "ratings",
        (F.col("active_users") / cohort_users).alias("retention"),
    )


def _month_number(date_col: str) -> Column:
    return (12 * F.year(date_col) + F.month(date_col)).cast("bigint")
