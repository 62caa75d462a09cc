"""The number of tasks that compute genre shares scales with the number of ratings."""

from collections import Counter

from pyspark.sql import functions as F

from reelforge.plans.learning.tastes import compute_genre_shares
from reelforge.session import TASK_ROWS_SETTING
from tests.support import create_df


def test_users_per_task_stay_bounded_with_few_shuffle_partitions(spark, configure):
    configure({TASK_ROWS_SETTING: "200", "spark.sql.shuffle.partitions": "2"})
    rows = [(user, film % 5, 4.0, 0) for user in range(400) for film in range(6)]
    ratings = create_df(
        spark, rows, "user_id long, movie_id long, rating double, rated_epoch long"
    )
    films = [(film, ["Drama"] if film else ["Drama", "War"]) for film in range(5)]
    genre_shares = compute_genre_shares(
        ratings, create_df(spark, films, "movie_id long, genres array<string>")
    )
    users = genre_shares.withColumn("task", F.spark_partition_id()).collect()
    assert [(user.films, user.mix) for user in users] == [(5, [1.0, 0.2])] * 400
    assert max(Counter(user.task for user in users).values()) < 50
