"""Test models against baselines on held-out data, and with degenerate or missing training data."""

import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelforge.jobs import JOBS
from reelforge.plans.learning.biases import predict_ratings
from reelforge.plans.learning.film_facts import (
    estimate_missing_revenue,
    predict_missing_genre,
)
from reelforge.plans.learning.recommendations import PRIOR_INTERACTIONS, recommend_films
from reelforge.plans.learning.tastes import cluster_rater_tastes, cluster_genre_shares
from reelforge.sql import list_sql_names
from tests import awkward_data
from tests.support import (
    assert_rows,
    film_page,
    create_df,
    make_metadata_cells,
    make_metadata_rows,
    make_page_rows,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture
def learnable_dir(data_root):
    return str(data_root / "sf0.01")


def split(data_dir):
    rows = fetch_sql_rows("split_ratings", data_dir)
    return [row[:3] for row in rows if not row[3]], [row[:3] for row in rows if row[3]]


def get_main_genres(data_dir):
    genres = sorted(
        fetch_sql_rows("genres_of_films", data_dir), key=lambda row: -row[2]
    )
    return {film: genre for film, genre, _ in genres}


def get_catalogue_interactions(data_dir):
    """Return the catalogue films each user rated in the training set, and each film's rater count."""
    catalogue = {film for (film,) in fetch_sql_rows("first_film_rows", data_dir, "id")}
    films_by_user = defaultdict(set)
    for user, film, _ in split(data_dir)[0]:
        films_by_user[user] |= {film} & catalogue
    return films_by_user, Counter(
        film for films in films_by_user.values() for film in films
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - list_sql_names()))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_predicted_ratings_beat_mean_baseline(spark, learnable_dir):
    training, held_out = split(learnable_dir)
    predictions = predict_ratings(spark, learnable_dir).collect()
    assert sorted(tuple(row[:3]) for row in predictions) == sorted(held_out)
    labels = [row.rating for row in predictions]
    training_mean = statistics.fmean(row[2] for row in training)
    error = math.dist(labels, [row.predicted for row in predictions])
    assert error <= 0.9 * math.dist(labels, [training_mean] * len(labels))


def test_held_out_ratings_do_not_leak_into_predictions(spark, tmp_path, awkward_dir):
    held_out = {row[:2] for row in split(awkward_dir)[1]}
    perturbed_ratings = [
        (
            order,
            user,
            film,
            0.5 if (user, film) in held_out and rating in (4, 5) else rating,
            epoch,
        )
        for order, user, film, rating, epoch in awkward_data.generate_tables()[
            "film_ratings"
        ]
    ]
    original_predictions = predict_ratings(spark, awkward_dir).drop("rating").collect()
    assert all(0.5 <= row.predicted <= 5 for row in original_predictions)
    new_predictions_df = predict_ratings(
        spark, write_tables(tmp_path, film_ratings=perturbed_ratings)
    )
    assert_rows(new_predictions_df.drop("rating"), original_predictions)


def test_recommends_top_scoring_unrated_films(spark, awkward_dir):
    films_by_user, rater_counts = get_catalogue_interactions(awkward_dir)
    get_genre = get_main_genres(awkward_dir).get
    genre_counts = Counter(get_genre(film) for film in rater_counts.elements())
    recommendations_by_user = defaultdict(list)
    for row in sorted(recommend_films(spark, awkward_dir).collect()):
        recommendations_by_user[row.user_id].append(row)
    for user, rated_films in films_by_user.items():
        user_genre_counts = Counter(map(get_genre, rated_films))
        expected_scores = {
            film: count
            * (
                user_genre_counts[get_genre(film)] / genre_counts[get_genre(film)]
                + PRIOR_INTERACTIONS / rater_counts.total()
            )
            / (len(rated_films) + PRIOR_INTERACTIONS)
            for film, count in rater_counts.items()
            if film not in rated_films
        }
        top_scores, recommendations = (
            sorted(expected_scores.values(), reverse=True)[:10],
            recommendations_by_user[user],
        )
        assert [row.place for row in recommendations] == list(
            range(1, len(top_scores) + 1)
        )
        assert [row.score for row in recommendations] == pytest.approx(top_scores)
        assert [
            expected_scores.pop(row.movie_id) for row in recommendations
        ] == pytest.approx(top_scores)


def test_recommendation_recall_is_comparable_to_popularity_baseline(
    spark, learnable_dir
):
    films_by_user, rater_counts = get_catalogue_interactions(learnable_dir)
    popular_films = sorted(rater_counts, key=lambda film: (-rater_counts[film], film))
    held_out = {row[:2] for row in split(learnable_dir)[1]}
    baseline_hits = sum(
        film
        in [
            candidate
            for candidate in popular_films
            if candidate not in films_by_user[user]
        ][:10]
        for user, film in held_out
    )
    recommendations = recommend_films(spark, learnable_dir).collect()
    recommended_pairs = {(row.user_id, row.movie_id) for row in recommendations}
    assert len(recommended_pairs) == 10 * len(films_by_user)
    assert len(recommended_pairs & held_out) >= 0.9 * baseline_hits


def test_estimated_revenue_beats_median_baseline(spark, learnable_dir):
    films = fetch_sql_rows(
        "budgeted_films", learnable_dir, "kaggle_id", "revenue", "release_date"
    )
    training = {
        film: revenue
        for film, revenue, release_date in films
        if (revenue or 0) > 0 and release_date.year < 2018
    }
    estimates = estimate_missing_revenue(spark, learnable_dir).collect()
    assert {row.kaggle_id for row in estimates} == {film[0] for film in films} - set(
        training
    )
    test_rows = [row for row in estimates if row.subset == "test"]
    training_median = statistics.median(training.values())
    error = sum(abs(math.log(row.estimated_revenue / row.revenue)) for row in test_rows)
    assert error <= 0.85 * sum(
        abs(math.log(training_median / row.revenue)) for row in test_rows
    )


def test_predicted_genres_beat_majority_class_baseline(spark, learnable_dir):
    genres = get_main_genres(learnable_dir)
    predictions = predict_missing_genre(spark, learnable_dir).collect()
    assert all(row.genre == genres.get(row.id) for row in predictions)
    test_rows = [row for row in predictions if row.subset == "test"]
    majority_count = max(Counter(row.genre for row in test_rows).values())
    assert sum(
        row.predicted_genre == row.genre for row in test_rows
    ) >= majority_count + 0.2 * len(test_rows)


def test_models_handle_invalid_numbers_and_overviews_without_tokens(spark, awkward_dir):
    estimates = estimate_missing_revenue(spark, awkward_dir).collect()
    revenues = [row.estimated_revenue for row in estimates]
    assert revenues and all(0 < revenue < math.inf for revenue in revenues)
    genres = {
        row.predicted_genre
        for row in predict_missing_genre(spark, awkward_dir).collect()
    }
    assert genres and genres <= set(get_main_genres(awkward_dir).values())


def test_models_train_on_single_film_without_overview_tokens(spark, tmp_path):
    training_fields = {
        "release_date": "1990-01-01",
        "revenue": "3000",
        "genres": "[{'name': 'Drama'}]",
    }
    films = [
        make_metadata_cells(1, overview="?", **training_fields),
        make_metadata_cells(2, overview="A ghost", release_date="2020-01-01"),
    ]
    data_dir = write_tables(
        tmp_path,
        wiki_records=make_page_rows(film_page(1), film_page(2)),
        film_metadata=make_metadata_rows(*films),
    )
    assert_rows(predict_missing_genre(spark, data_dir), [(2, "missing", None, "Drama")])
    assert_rows(
        estimate_missing_revenue(spark, data_dir), [(2, "missing", None, 3000.0)]
    )


def test_clusters_are_compact_and_most_users_match_nearest_centroid(
    spark, learnable_dir
):
    genres_by_film = defaultdict(set)
    genre_sets_by_user = defaultdict(list)
    for film, genre, _ in fetch_sql_rows("genres_of_films", learnable_dir):
        genres_by_film[film].add(genre)
    for user, film in fetch_sql_rows(
        "current_ratings", learnable_dir, "user_id", "movie_id"
    ):
        genre_sets_by_user[user] += (
            [genres_by_film[film]] if film in genres_by_film else []
        )
    users = cluster_rater_tastes(spark, learnable_dir).collect()
    expected_film_counts = {
        user: len(genre_sets)
        for user, genre_sets in genre_sets_by_user.items()
        if len(genre_sets) >= 5
    }
    assert {user.user_id: user.films for user in users} == expected_film_counts

    all_genres = set().union(*genres_by_film.values())
    genre_shares = np.array(
        [
            [
                np.mean(
                    [genre in genres for genres in genre_sets_by_user[user.user_id]]
                )
                for genre in all_genres
            ]
            for user in users
        ]
    )
    cluster_ids = np.array([user.segment for user in users])
    assert set(cluster_ids) == set(range(8))
    centroids = np.array(
        [genre_shares[cluster_ids == i].mean(axis=0) for i in range(8)]
    )
    total_sum_of_squares = ((genre_shares - genre_shares.mean(axis=0)) ** 2).sum()
    assert (
        (genre_shares - centroids[cluster_ids]) ** 2
    ).sum() <= 0.8 * total_sum_of_squares
    nearest_cluster_ids = (
        ((genre_shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster_ids == cluster_ids).mean() >= 0.9


@pytest.mark.parametrize("different", [1, 8])
def test_uses_all_clusters_given_enough_distinct_vectors(spark, different):
    genre_shares = [([0.0, 1.0],)] * 200 + [
        ([10.0**-exponent, 1.0],) for exponent in range(different - 1)
    ]
    assignments = (
        cluster_genre_shares(create_df(spark, genre_shares, "mix array<double>"), 8)
        .distinct()
        .collect()
    )
    assert len(assignments) == len({row.segment for row in assignments}) == different
