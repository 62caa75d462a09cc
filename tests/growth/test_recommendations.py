"""The recommender shuffles user-film interactions, not the much larger candidate set."""

import random

from reelforge.plans.learning import recommendations
from reelforge.sinks.scratch import stage
from tests.support import assert_rows, create_df, measure_shuffled_rows


def test_candidates_are_not_shuffled_and_head_size_does_not_change_results(
    spark, monkeypatch
):
    rng, films = random.Random(0), range(100)
    interactions = [
        (user, film)
        for user in range(2_000)
        for film in rng.sample(films, 3 + user % 5)
    ]
    interactions += [(-1, film) for film in films[3:]] + [(-2, 500)]
    training = stage(
        create_df(spark, interactions, "user_id long, movie_id long"), "training"
    )
    catalogue = create_df(
        spark, [(n, f"genre:{n % 5}") for n in films], "movie_id long, shelf string"
    )
    recommended, shuffled_rows = measure_shuffled_rows(
        spark, lambda: recommendations.recommend(training, catalogue, 10).collect()
    )
    assert len(recommended) == 10 * 2_001 + 3
    assert 0 < shuffled_rows < 3 * len(interactions)

    monkeypatch.setattr(recommendations, "_HEAD_ENTRIES", 6 * 15)
    assert_rows(recommendations.recommend(training, catalogue, 10), recommended)
