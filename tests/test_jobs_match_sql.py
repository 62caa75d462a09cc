"""Test that every job with an exact, deterministic result matches its reference SQL."""

import json

import pytest

from reelforge.jobs import JOBS
from reelforge.sql import list_sql_names
from tests.support import assert_matches_sql

# Every job runs on the edge-case dataset. These also run on the sample and empty datasets;
# together they cover every source and every report that has a fixed set of rows.
CORE_JOBS = (
    "constant_columns",
    "conversion_audit",
    "explore_wiki_records",
    "load_film_warehouse",
    "load_row_funnel",
    "money_form_coverage",
    "movies_with_ratings",
    "ratings_quality_report",
    "source_conflict_report",
    "stream_first_film_pages",
    "upsert_metadata",
    "upsert_ratings",
)


def pytest_generate_tests(metafunc):
    if "name" in metafunc.fixturenames:
        job_names = sorted(JOBS.keys() & list_sql_names())
        multi_dataset_jobs = (
            job_names if metafunc.config.getoption("--sample", None) else CORE_JOBS
        )
        cases = [("awkward", name) for name in job_names]
        cases += [
            (dataset, name)
            for dataset in ("sample", "empty")
            for name in multi_dataset_jobs
        ]
        metafunc.parametrize(("data_dir", "name"), cases, indirect=["data_dir"])


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_job_matches_reference_sql(spark, data_dir, name, empty_dir):
    row_count = assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)
    assert row_count or data_dir == empty_dir
