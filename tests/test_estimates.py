"""Test that approximate aggregates stay within their documented error bounds."""

import bisect

import pytest

from reelforge.plans.pages.exploration import approx_key_cardinality
from reelforge.plans.ratings.estimates import (
    AGE_QUANTILES,
    approx_distinct_raters,
    approx_rating_age_quantiles,
)
from tests.support import fetch_sql_rows


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, data_root):
    """Provide a dataset large enough to make sketches approximate, and the edge-case dataset."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return str(data_root / request.param)


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (approx_distinct_raters, "exact_distinct_raters"),
        (approx_key_cardinality, "exact_key_cardinality"),
    ],
)
def test_distinct_counts_are_within_three_percent(spark, data_dir, job, exact):
    approx_counts = {tuple(row[:-1]): row[-1] for row in job(spark, data_dir).collect()}
    exact_counts = {row[:-1]: row[-1] for row in fetch_sql_rows(exact, data_dir)}
    assert approx_counts == pytest.approx(exact_counts, rel=0.03)


def test_age_quantiles_are_within_rank_tolerance(spark, data_dir):
    ages_by_year = dict(fetch_sql_rows("sorted_rating_ages", data_dir))
    quantile_rows = approx_rating_age_quantiles(spark, data_dir).collect()
    assert sorted(row.release_year for row in quantile_rows) == sorted(ages_by_year)
    for row in quantile_rows:
        ages = ages_by_year[row.release_year]
        assert row.ratings == len(ages)
        for column, quantile in AGE_QUANTILES.items():
            min_rank = bisect.bisect_left(ages, row[column]) + 1
            max_rank = bisect.bisect(ages, row[column])
            tolerance = 0.01 * len(ages) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * len(ages) <= max_rank + tolerance
            )
