"""The number of tasks that compute user profiles scales with the number of ratings."""

from collections import Counter

from pyspark.sql import functions as F

from reelforge.plans.ratings.summaries import user_rating_profiles
from reelforge.session import TASK_ROWS_SETTING
from tests.support import make_metadata_cells, make_metadata_rows, write_tables


def test_users_per_task_stay_bounded_with_few_shuffle_partitions(
    spark, configure, tmp_path
):
    configure({TASK_ROWS_SETTING: "100", "spark.sql.shuffle.partitions": "2"})
    data_dir = write_tables(
        tmp_path,
        film_ratings=[(n, n // 3, n % 3, 1.0 + n % 3, n % 3) for n in range(1_200)],
        film_metadata=make_metadata_rows(
            make_metadata_cells(1, genres="[{'name': 'War'}, {'name': 'Spy'}]")
        ),
    )
    users = user_rating_profiles(spark, data_dir).withColumn(
        "task", F.spark_partition_id()
    )
    users = users.collect()
    assert [tuple(user[1:-1]) for user in users] == [
        (3, 2.0, 2.0, 0, 2, "Spy", 1)
    ] * 400
    assert max(Counter(user.task for user in users).values()) < 50
