"""Keyed table lookups are null-safe and do not shuffle the lookup keys."""

import pytest
from pyspark.sql import functions as F

from reelforge.session import cached
from reelforge.sinks.commits import KeyedTable
from tests.support import (
    assert_rows,
    create_df,
    collect_sorted_rows,
    measure_shuffled_rows,
)

SCHEMA = "user long, film long, stars long"
KEYS = ["user", "film"]


@pytest.fixture
def rows(spark, as_if_large):
    return lambda *values: create_df(spark, values, SCHEMA)


@pytest.mark.parametrize("commits", [1, 2])
def test_lookup_shuffles_only_stored_rows_and_each_snapshot_once(
    spark, tmp_path, rows, commits
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEYS)
    table.upsert(rows(*[(user, 1, 0) for user in range(100)]))
    if commits == 2:
        table.upsert(rows((7, 1, 0)))
    incoming = rows(*[(user, film, 1) for user in range(100) for film in range(10)])
    with cached(
        incoming.groupBy(*KEYS).agg(F.sum("stars").alias("stars"))
    ) as lookup_keys:
        matched = table.matching(lookup_keys, KEYS)
        matched, shuffled_rows = measure_shuffled_rows(
            spark, lambda: collect_sorted_rows(matched)
        )
    assert sorted(matched) == [(user, 1, 0) for user in range(100)]
    assert 0 < shuffled_rows < 110


def test_lookup_returns_current_rows_for_null_duplicate_and_partial_keys(
    spark, tmp_path, rows
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, KEYS, bucket_by=["user"])
    table.upsert(rows((1, 1, 0), (1, 2, 0), (1, None, 0), (None, 1, 0), (0, 1, 0)))
    table.exchange(rows((1, 2, 0)), rows((1, 1, 5), (1, None, 5), (None, 1, 5)))
    assert_rows(
        table.matching(rows((1, 1, 9), (1, 1, 9), (1, 2, 9)), KEYS), [(1, 1, 5)]
    )
    assert_rows(
        table.matching(rows((1, None, 9), (0, 1, 9)), KEYS), [(1, None, 5), (0, 1, 0)]
    )
    assert_rows(table.matching(rows((None, 1, 9)), KEYS), [(None, 1, 5)])
    assert_rows(table.matching(rows((1, 9, 9)), ["user"]), [(1, 1, 5), (1, None, 5)])
    assert_rows(table.matching(rows(), KEYS), [])
