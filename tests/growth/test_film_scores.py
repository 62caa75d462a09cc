"""The first batch of film scores, usually a full backfill, is cached only once."""

import re

import pytest

from reelforge.streaming.ratings import CurrentFilmScores
from tests.support import assert_rows, create_df, get_physical_plan

SCHEMA = "ord long, user_id long, movie_id long, rating double, rated_epoch long"
# Synthetic ratings: a duplicate, a timestamp tie, a null in each field and an out-of-range value.
RATINGS = [
    (1, 1, 7, 2.0, 10),
    (1, 1, 7, 2.0, 10),
    (2, 2, 7, 1.0, 0),
    (3, 2, 7, 4.0, 0),
    (4, None, 7, 5.0, 50),
    (5, 1, None, 5.0, 50),
    (6, 1, 7, None, 50),
    (7, 1, 7, 5.0, None),
    (8, 1, 7, 5.5, 50),
]


def test_first_batch_is_cached_once(spark, tmp_path, monkeypatch):
    job = CurrentFilmScores(spark, str(tmp_path))
    plans = []
    original_upsert = job.standing.upsert

    def capture_plan_and_upsert(df, batch_id):
        plans.append(get_physical_plan(df))
        original_upsert(df, batch_id)

    monkeypatch.setattr(job.standing, "upsert", capture_plan_and_upsert)
    job.write_batch(create_df(spark, RATINGS, SCHEMA), 0)
    [plan] = plans
    assert len(re.findall(r"^\(\d+\) InMemoryRelation", plan, re.MULTILINE)) == 1
    assert_rows(job.result(), [(7, 2, 3.0, 10)])


@pytest.mark.parametrize("first", [RATINGS, []])
def test_newer_ratings_replace_older_ones_regardless_of_first_batch(
    spark, tmp_path, first
):
    job = CurrentFilmScores(spark, str(tmp_path))
    updated = (9, 2, 7, 0.5, 20)
    late = (10, 1, 7, 5.0, 9)
    new = (11, 1, 8, 3.5, 1)
    for batch_id, batch_rows in enumerate([first, [*RATINGS, updated, late, new]]):
        job.write_batch(create_df(spark, batch_rows, SCHEMA), batch_id)
    assert_rows(job.result(), [(7, 2, 1.25, 20), (8, 1, 3.5, 1)])
