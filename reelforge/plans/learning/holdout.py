"""Train/test splitting for model evaluation."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.sinks.scratch import stage

# Minimum number of current ratings for a user to count as active.
MIN_ACTIVE_USER_RATINGS = 5
# Films released on or after this date are excluded from training.
TEST_RELEASES_FROM = datetime.date(2018, 1, 1)


def split_ratings(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current ratings into staged train/test sets, holding out each active user's latest."""
    ratings = stage(
        ratings.select("user_id", "movie_id", "rating", "rated_epoch"), "ratings"
    )
    latest_rating = F.max(F.struct("rated_epoch", "movie_id", "rating")).alias("latest")
    test_df = stage(
        ratings.groupBy("user_id")
        .agg(latest_rating, F.count("*").alias("ratings"))
        .filter(F.col("ratings") >= MIN_ACTIVE_USER_RATINGS)
        .select("user_id", "latest.*"),
        "held-out",
    )
    train_df = ratings.drop("rated_epoch").join(
        test_df, ["user_id", "movie_id"], "left_anti"
    )
    return stage(train_df, "training"), test_df
