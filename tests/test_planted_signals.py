"""Tests that each model recovers a known signal from small synthetic tables with dirty rows."""

import random

import pytest

from reelforge.plans.learning.biases import predict_ratings
from reelforge.plans.learning.film_facts import (
    estimate_missing_revenue,
    predict_missing_genre,
)
from reelforge.plans.learning.recommendations import recommend_films
from reelforge.plans.learning.tastes import cluster_rater_tastes
from tests.support import (
    film_page,
    make_metadata_cells,
    make_metadata_rows,
    make_page_rows,
    write_tables,
)

GENRE_COUNT = 8
FILMS = range(160)
USERS = range(240)


def film(number):
    """Build film metadata whose overview encodes the genre and whose revenue is budget * votes / 10."""
    budget = 1_000 * (number + 1)
    votes = 10 + 7 * number % 90
    return make_metadata_cells(
        number,
        genres=f"[{{'name': 'Genre {number % GENRE_COUNT}'}}]",
        overview=f"A long and winding tale of Topic{number % GENRE_COUNT}, part {number % 3}.",
        release_date="2020-01-01" if number >= 120 else "2000-01-01",
        budget=str(budget),
        revenue=str(budget * votes / 10),
        vote_count=str(votes),
    )


def compute_synthetic_rating(user_id, movie_id):
    """Return a base rating plus a user bias and a film bias."""
    return 1.0 + user_id % 3 + movie_id % 5 / 2


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic tables in which each user rates 12 films from the genre determined by their ID."""
    rng = random.Random(0)
    ratings = [
        (
            user_id,
            movie_id,
            compute_synthetic_rating(user_id, movie_id),
            rng.randint(1, 10**9),
        )
        for user_id in USERS
        for movie_id in rng.sample(FILMS[user_id % GENRE_COUNT :: GENRE_COUNT], 12)
    ]
    dirty_ratings = [
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        (1, 2, 10.0, 1),
        (1, 2, 3.0, None),
    ]
    dirty_films = [
        film(0),
        make_metadata_cells(
            200, overview="filler " * 20_000 + "TOPIC3", genres="[{'name': 'cut"
        ),
        make_metadata_cells(
            201, overview="  ", release_date="2000-01-01", vote_count="50", revenue="?"
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        wiki_records=make_page_rows(*map(film_page, [*FILMS, 201]), None),
        film_metadata=make_metadata_rows(*map(film, FILMS), *dirty_films),
        film_ratings=[
            (n, *row) for n, row in enumerate(ratings + ratings[:9] + dirty_ratings)
        ],
    )


def test_predicts_held_out_ratings_with_low_error(spark, planted_dir):
    rows = predict_ratings(spark, planted_dir).collect()
    errors = [abs(row.predicted - row.rating) for row in rows]
    assert len(errors) == len(USERS)
    assert sum(errors) / len(errors) < 0.25


def test_top_recommendation_matches_preferred_genre(spark, planted_dir):
    top_rows = recommend_films(spark, planted_dir).filter("place = 1").collect()
    assert {row.user_id: row.movie_id % GENRE_COUNT for row in top_rows} == {
        u: u % GENRE_COUNT for u in USERS
    }


def test_clustering_yields_one_segment_per_preferred_genre(spark, planted_dir):
    users = cluster_rater_tastes(spark, planted_dir).collect()
    assert {(user.user_id, user.films) for user in users} == {
        (user_id, 12) for user_id in USERS
    }
    genre_segments = {(user.user_id % GENRE_COUNT, user.segment) for user in users}
    assert sorted(segment for _, segment in genre_segments) == list(range(GENRE_COUNT))


def test_estimates_revenue_from_budget_and_votes(spark, planted_dir):
    rows = estimate_missing_revenue(spark, planted_dir).collect()
    expected = {row.kaggle_id: row.revenue for row in rows if row.subset == "test"} | {
        201: 5_000
    }
    assert set(expected) == {*FILMS[120:], 201}
    estimates = {row.kaggle_id: row.estimated_revenue for row in rows}
    assert estimates == pytest.approx(expected, rel=0.1)


def test_predicts_genre_from_overview_without_truncation(spark, planted_dir):
    rows = predict_missing_genre(spark, planted_dir).collect()
    predictions = {row.id: row.predicted_genre for row in rows}
    assert predictions == {n: f"Genre {n % GENRE_COUNT}" for n in FILMS[120:]} | {
        200: "Genre 3"
    }


def test_predicts_genre_from_rare_terms_in_large_vocabulary(spark, tmp_path):
    common_words = " ".join(f"word{number}" for number in range(140_000))
    films = [
        make_metadata_cells(
            1, overview=f"{common_words} cowboy", genres="[{'name': 'Western'}]"
        ),
        make_metadata_cells(
            2, overview=f"{common_words} rocket", genres="[{'name': 'Space'}]"
        ),
        make_metadata_cells(3, overview="word1 cowboy"),
        make_metadata_cells(4, overview="word1 rocket"),
    ]
    data_dir = write_tables(tmp_path, film_metadata=make_metadata_rows(*films))
    predictions_df = predict_missing_genre(spark, data_dir).select(
        "id", "predicted_genre"
    )
    assert dict(predictions_df.collect()) == {3: "Western", 4: "Space"}


@pytest.mark.parametrize("revenue", [1e-6, 1e40])
def test_revenue_model_fits_extreme_values_and_ignores_infinity(
    spark, tmp_path, revenue
):
    films = [
        make_metadata_cells(1, release_date="1990-01-01", revenue=str(revenue)),
        make_metadata_cells(2, release_date="1990-01-01", revenue="1e400"),
        make_metadata_cells(3, release_date="2020-01-01"),
    ]
    pages = make_page_rows(*map(film_page, (1, 2, 3)))
    data_dir = write_tables(
        tmp_path, wiki_records=pages, film_metadata=make_metadata_rows(*films)
    )
    estimate = estimate_missing_revenue(spark, data_dir).filter("kaggle_id = 3").first()
    assert estimate.estimated_revenue == pytest.approx(revenue)
