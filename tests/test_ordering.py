"""Tests that global ordering operators match the results computed from a sorted list."""

import itertools
import random
import statistics

import pytest

from reelforge.operators.ordering import (
    compute_exact_median,
    get_top_k_rows,
    with_position,
    with_running_max,
)
from reelforge.operators.sessions import merge_sessions
from reelforge.plans.ratings.quality import late_ratings_report
from reelforge.sinks.scratch import stage
from tests.support import assert_rows, create_df, get_physical_plan, write_tables


def test_positions_are_contiguous_for_skewed_keys(spark):
    keys = [
        -(2**63),
        *range(2_000),
        *(2**62 + offset for offset in range(500)),
        2**63 - 1,
    ]
    shuffled_df = create_df(
        spark, zip(random.Random(1).sample(keys, len(keys))), "key long"
    )
    assert_rows(
        with_position(shuffled_df.repartition(5), ["key"]), zip(keys, itertools.count())
    )


def test_positions_are_correct_with_max_range_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "10000"})
    numbered_df = with_position(spark.range(0, 900_000, 3), ["id"])
    assert_rows(numbered_df.selectExpr("count_if(id = 3 * position)"), [(300_000,)])


def test_contiguous_keys_are_numbered_without_shuffle(spark):
    numbered_df = with_position(spark.range(2**40 + 99, 2**40 - 1, -1), ["id"])
    assert "Exchange" not in get_physical_plan(numbered_df)
    assert_rows(numbered_df, [(2**40 + position, position) for position in range(100)])


@pytest.mark.parametrize("rows", [150, 210, 5_000])
def test_top_k_returns_smallest_keys_and_pushes_down_filter_on_large_input(spark, rows):
    keys = random.Random(rows).sample(range(-(2**40), 2**40), rows)
    top_k_df = get_top_k_rows(
        stage(create_df(spark, zip(keys), "key long"), "keys"), "key", 200
    )
    assert_rows(top_k_df, zip(sorted(keys)[:200]))
    assert ("LessThanOrEqual(key," in get_physical_plan(top_k_df)) == (rows == 5_000)


def test_strings_sort_by_code_point_with_nulls_first(spark):
    names = [None, "", "B", "a", 'quote"', "é", "Ａ", "\U00020000"]
    rows = [(name, number) for name in names for number in range(40)]
    numbered_df = with_position(
        create_df(spark, rows[::-1], "name string, n int"), ["name", "n"]
    )
    assert_rows(numbered_df, [(*row, position) for position, row in enumerate(rows)])


def test_running_max_propagates_across_range_partitions(spark):
    rng = random.Random(2)
    values = [i + rng.choice([0] * 50 + [-40, 300]) for i in range(3_000)]
    df = create_df(spark, enumerate(values), "ord long, value long").repartition(5)
    expected = zip(itertools.count(), values, itertools.accumulate(values, max))
    assert_rows(with_running_max(df, ["ord"], "value", "highest"), expected)


def test_median_is_exact_for_small_large_and_tied_groups(spark):
    rng = random.Random(3)
    groups = {
        "one": [2.0],
        "two": [1.0, 4.0],
        None: [1.0, 2.0, 9.0],
        "tied": [7.0] * 900 + [1.0] * 101,
        "large": [rng.random() for _ in range(2_000)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    df = create_df(spark, indexed_rows, "n int, key string, value double")
    medians_df = compute_exact_median(df, ["key"], "value", "median", spread_by="n")
    assert_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_session_ends_only_when_gap_exceeds_threshold(spark):
    intervals = [
        (0, 0),
        (10, 10),
        (10, 10),
        (21, 21),
        (40, 90),
        (55, 55),
        (100, 100),
        (111, 111),
    ]
    rows = [(1, *interval, 1) for interval in intervals]
    df = create_df(spark, rows, "user int, start long, end long, events long")
    expected = [(1, 0, 10, 3), (1, 21, 21, 1), (1, 40, 100, 3), (1, 111, 111, 1)]
    assert_rows(merge_sessions(df, "user", 10), expected)


def test_lateness_buckets_have_inclusive_bounds(spark, tmp_path):
    lags = [0, 0, 1, 3_600, 3_601, 86_400, 86_401, 2_592_000, 2_592_001, 10_000_000]
    ratings = [(i, 1, 1, 3.0, 10_000_000 - lag) for i, lag in enumerate(lags)]
    report_df = late_ratings_report(spark, write_tables(tmp_path, film_ratings=ratings))
    buckets = ["in_order", "hour", "day", "month", "longer"]
    assert_rows(
        report_df,
        [(bucket, 2, max_lag, 0.2) for bucket, max_lag in zip(buckets, lags[1::2])],
    )
