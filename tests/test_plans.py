"""Tests for physical plan properties that job performance on large tables depends on."""

import re

import pytest

from reelforge.jobs import JOBS
from tests.support import get_physical_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda job_name: get_physical_plan(JOBS[job_name](spark, sample_dir))


def count_shuffles(plan_text):
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


def test_merge_parses_json_once_without_python_udfs_or_cross_joins(plan):
    plan_text = plan("movies_with_ratings")
    assert plan_text.count("from_json(") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_unused_columns_are_not_scanned_or_parsed(plan):
    plan_text = plan("join_coverage")
    assert "ReadSchema: struct<adult:string,id:string,imdb_id:string>" in plan_text
    assert "EqualTo(adult,False)" in plan_text
    assert "Box office" not in plan_text


def test_histogram_uses_partial_aggregation_and_single_shuffle(plan):
    plan_text = plan("rating_histogram")
    assert count_shuffles(plan_text) == 1
    assert "partial_count" in plan_text and "rated_epoch" not in plan_text


@pytest.mark.parametrize(
    "name", ["select_film_records", "parse_budget", "clean_metadata"]
)
def test_map_only_jobs_do_not_shuffle(plan, name):
    assert count_shuffles(plan(name)) == 0


def test_page_deduplication_uses_partial_aggregation(plan):
    assert "partial_min_by" in plan("dedup_wiki_films")


def test_top_films_uses_partial_window_group_limit(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("top_films_per_genre"))


def test_quality_report_scans_ratings_once(plan):
    assert (
        len(re.findall("Location: .*film_ratings", plan("ratings_quality_report"))) == 1
    )


def test_fold_alt_titles_reads_materialized_table_without_rescanning_source(plan):
    plan_text = plan("fold_alt_titles")
    assert "wiki_records" not in plan_text and "EqualTo(has_titles,true)" in plan_text


def test_current_ratings_scans_and_shuffles_once_with_partial_aggregation(plan):
    plan_text = plan("current_ratings")
    assert (
        len(re.findall("Location: .*film_ratings", plan_text))
        == count_shuffles(plan_text)
        == 1
    )
    assert "partial_max" in plan_text


def test_cohort_retention_scans_two_columns_once_and_aggregates_before_shuffle(plan):
    plan_text = plan("rater_cohort_retention")
    assert re.findall("ReadSchema: (.*)", plan_text) == [
        "struct<user_id:bigint,rated_epoch:bigint>"
    ]
    assert plan_text.index("partial_count") < plan_text.index("hashpartitioning")
