"""Each bias-fitting iteration shuffles only per-film aggregates, not rating or user rows."""

from reelforge.plans.learning.biases import fit_biases
from tests.support import create_df, measure_shuffled_rows


def test_each_extra_iteration_shuffles_at_most_two_rows_per_film_and_block(spark):
    n_films = 10
    n_blocks = spark.sparkContext.defaultParallelism
    rows = [
        (user, film, 1.0 + user * film % 5)
        for user in range(2_000)
        for film in range(n_films)
    ]
    ratings = create_df(spark, rows, "user_id long, movie_id long, rating double")
    _, shuffled_two_iters = measure_shuffled_rows(
        spark, lambda: fit_biases(ratings, 2, 10, 5)
    )
    _, shuffled_four_iters = measure_shuffled_rows(
        spark, lambda: fit_biases(ratings, 4, 10, 5)
    )
    assert 0 < (shuffled_four_iters - shuffled_two_iters) / 2 <= 2 * n_films * n_blocks
