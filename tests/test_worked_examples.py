"""Tests that run jobs on small synthetic inputs and check hand-computed results."""

import math
from datetime import date, datetime

import pytest

from reelforge.jobs import JOBS
from tests.support import (
    assert_rows,
    make_csv_text,
    film_page,
    make_metadata_cells,
    make_metadata_rows,
    make_page_rows,
    write_tables,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given tables, adding `ord` to each rating."""

    def run_job(job_name, *job_args, ratings=(), **tables):
        indexed_ratings = [(i, *rating) for i, rating in enumerate(ratings)]
        data_dir = write_tables(
            tmp_path / job_name, film_ratings=indexed_ratings, **tables
        )
        return JOBS[job_name](spark, data_dir, *job_args)

    return run_job


def test_pivot_has_zero_filled_column_per_rating_value(spark, run, tmp_path):
    ratings = [
        (1, 1, 4.0, 0),
        (2, 1, 4.0, 0),
        (1, 2, 0.5, 0),
        (1, 2, 10.0, 0),
        (None, 3, 4.0, 0),
    ]
    ratings += [(1, None, 2.0, 0), (1, 4, None, 0)]
    run("rating_value_counts", str(tmp_path), ratings=ratings)
    wide_df = spark.read.parquet(str(tmp_path / "rating_counts"))
    assert wide_df.columns == ["movie_id", "rating_0.5", "rating_4.0", "rating_10.0"]
    assert_rows(wide_df, [(1, 0, 2, 0), (2, 1, 0, 1), (3, 0, 0, 0)])


def test_film_stats_use_latest_rating_per_user(run):
    ratings = [
        (1, 1, 0.5, 1),
        (1, 1, 1.0, 2),
        (2, 1, 2.0, 1),
        (3, 1, 4.0, 1),
        (4, 1, 5.0, 1),
    ]
    stats_df = run(
        "film_rating_stats", ratings=[*ratings, (1, 2, 3.5, 1), (2, 2, 3.7, 1)]
    )
    assert_rows(
        stats_df,
        [(1, 4, 3.0, 3.0, math.sqrt(10 / 3), 0.5), (2, 1, 3.5, 3.5, None, 0.0)],
    )


def test_biases_are_regularized_towards_global_mean(run):
    # The film bias f and user bias u converge to the solution of 11f = 2 - u and 6u = 2 - f.
    baseline_df = run("rating_bias_baseline", ratings=[(1, 7, 5.0, 1), (2, 8, 1.0, 1)])
    expected = [("film", 7, 1, 3 + 2 / 13), ("film", 8, 1, 3 - 2 / 13)]
    assert_rows(
        baseline_df, [*expected, ("user", 1, 1, 3 + 4 / 13), ("user", 2, 1, 3 - 4 / 13)]
    )


def test_spike_requires_count_above_five_times_trailing_28_day_mean(run):
    ratings = [
        (1, movie_id, rating, 30 * SECONDS_PER_DAY)
        for movie_id in (1, 2)
        for rating in [5.0] * 8 + [3.0] * 2
    ]
    ratings += [(1, 1, 3.0, (2 + i % 28) * SECONDS_PER_DAY) for i in range(55)] + [
        (1, 1, 3.0, SECONDS_PER_DAY)
    ]
    ratings += [(1, 2, 3.0, (2 + i % 28) * SECONDS_PER_DAY) for i in range(56)]
    assert_rows(
        run("rating_spikes", ratings=ratings),
        [(1, date(1970, 1, 31), 10, 55, 4.6, 0.8)],
    )


def test_millisecond_scale_epochs_map_to_distinct_days_and_months(run):
    # 400 years have 146,097 days, so this is the first second of the year 57,970.
    future_epoch = 140 * 146_097 * SECONDS_PER_DAY
    ratings = [(1, 1, 2.0, future_epoch + SECONDS_PER_DAY)] * 10 + [
        (1, 1, 4.0, future_epoch + 40 * SECONDS_PER_DAY)
    ] * 10
    monthly_df = run("monthly_rating_trend", ratings=ratings)
    assert_rows(
        monthly_df.selectExpr("string(month_start)", "running_mean"),
        [("+57970-01-01", 2.0), ("+57970-02-01", 3.0)],
    )
    spike_days_df = run("rating_spikes", ratings=ratings).selectExpr(
        "string(rating_day)"
    )
    assert_rows(spike_days_df, [("+57970-01-02",), ("+57970-02-10",)])


def test_metadata_history_is_ordered_by_export_time_not_arrival(run):
    export_times = [datetime(2025, 1, day) for day in (1, 2, 3)]
    exports = [
        (export_times[2], "1000"),
        (export_times[0], "2000"),
        (export_times[1], "2000"),
    ]
    history_df = run(
        "metadata_history",
        film_metadata=make_metadata_rows(make_metadata_cells(1)),
        metadata_files=[
            (i, export_time, make_csv_text([make_metadata_cells(1, budget=budget)]))
            for i, (export_time, budget) in enumerate(exports)
        ],
    )
    assert_rows(
        history_df.select("version", "budget", "valid_from", "valid_to"),
        [
            (1, 1000, None, export_times[0]),
            (2, 2000, export_times[0], export_times[2]),
            (3, 1000, export_times[2], None),
        ],
    )


def test_reports_silently_misparsed_values(run):
    misparsed_page = film_page(
        1, **{"Release date": "July 4, 1990", "Running time": "1.5 hours"}
    )
    valid_page = film_page(
        2, **{"Release date": "July 14, 1990", "Budget": "$2 million"}
    )
    assert_rows(
        run(
            "misread_page_values",
            wiki_records=make_page_rows(misparsed_page, valid_page),
        ),
        [
            (
                0,
                "release_date",
                "July 4, 1990",
                None,
                None,
                date(1990, 1, 1),
                date(1990, 7, 4),
            ),
            (0, "running_time", "1.5 hours", 300.0, 90.0, None, None),
        ],
    )


def test_reports_only_values_unique_to_lower_priority_alias(run):
    page = film_page(
        1, **{"Story by": "Ann", "Screenplay by": ["Ann", "Bo"], "Writer(s)": "Ann"}
    )
    dropped_df = run("overruled_alias_values", wiki_records=make_page_rows(page))
    assert_rows(dropped_df, [(0, "writers", "Story by", "Screenplay by", ["Bo"])])


def test_missing_field_is_filled_from_first_non_null_duplicate(run):
    pages = [film_page(1, Country=country) for country in (None, "Peru", "Chad")]
    fillable_df = run(
        "gaps_fillable_from_repeats", wiki_records=make_page_rows(*pages, film_page(2))
    )
    assert_rows(fillable_df, [("tt0000001", "country", 0, 1, ["Peru"], 2)])


def test_falls_back_to_page_value_for_zero_but_not_null_metadata(run):
    page = film_page(
        1, Budget="$5 million", Length="90 min", **{"Box office": "$7 million"}
    )
    sources_df = run(
        "movie_figure_sources",
        wiki_records=make_page_rows(page),
        film_metadata=make_metadata_rows(
            make_metadata_cells(1, budget="0", runtime="100")
        ),
    )
    assert_rows(
        sources_df.select("field", "metadata_value", "page_value", "value", "source"),
        [
            ("runtime", 100.0, 90.0, 100.0, "metadata"),
            ("budget", 0.0, 5e6, 5e6, "page"),
            ("revenue", None, 7e6, None, "none"),
        ],
    )


def test_trial_load_writes_constant_column_names(spark, run, tmp_path):
    long_text = "long " * 20
    films = [
        make_metadata_cells(number, tagline=long_text, overview=f"{long_text}{number}")
        for number in (1, 2)
    ]
    run(
        "trial_load_first_ratings",
        str(tmp_path),
        wiki_records=make_page_rows(film_page(1), film_page(2)),
        film_metadata=make_metadata_rows(*films),
    )
    constant_columns = {
        name for (name,) in spark.read.parquet(f"{tmp_path}/constant_columns").collect()
    }
    assert {"video", "budget", "tagline"} <= constant_columns and not {
        "title",
        "overview",
    } & constant_columns


def test_cohort_is_month_of_earliest_rating_regardless_of_arrival_order(run):
    february = 31 * SECONDS_PER_DAY
    next_january = 365 * SECONDS_PER_DAY
    events = [
        (1, next_january),
        (1, next_january),
        (1, february - 1),
        (2, 1),
        (3, february),
    ]
    events += [(3, 0), (None, 5), (4, None), (4, 10**12)]
    assert_rows(
        run(
            "rater_cohort_retention",
            ratings=[(user_id, None, None, epoch) for user_id, epoch in events],
        ),
        [
            (date(1970, 1, 1), 0, 2, 2, 2, 1.0),
            (date(1970, 1, 1), 12, 2, 1, 2, 0.5),
            (date(1970, 2, 1), 0, 1, 1, 1, 1.0),
        ],
    )


def test_correlations_use_pairwise_complete_observations(run):
    budget_revenue_pairs = [
        ("1", "10"),
        ("2", "30"),
        ("3", "20"),
        ("4", "900"),
        ("0", "25"),
    ]
    records = [
        make_metadata_cells(number, budget=budget, revenue=revenue)
        for number, (budget, revenue) in enumerate(budget_revenue_pairs)
    ]
    correlations = run(
        "film_figure_correlations",
        wiki_records=make_page_rows(*map(film_page, range(len(budget_revenue_pairs)))),
        film_metadata=make_metadata_rows(*records, records[0]),
    ).collect()
    assert len(correlations) == 28
    assert [row for row in correlations if row[2:] != (0, None)] == [
        ("budget", "revenue", 4, 0.8)
    ]
