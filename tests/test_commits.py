"""Tests for commit-based keyed tables and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reelforge.errors import TargetError
from reelforge.sinks.commits import BUCKETS_SETTING, KeyedTable, open_feed_table
from reelforge.sinks.scratch import new_scratch_path, stage
from tests.support import create_df, get_physical_plan, collect_sorted_rows

SCHEMA = "key string, value long"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, pairs, SCHEMA)


def list_commit_folders(table):
    return sorted(path.name for path in Path(table.path).iterdir())


def parts(df):
    """Return the (commit, bucket) directory names of a DataFrame's input files."""
    return {Path(file).parts[-3:-1] for file in df.inputFiles()}


def test_upserts_and_deletes_apply_in_order_across_snapshots(
    spark, tmp_path, rows, configure
):
    configure({BUCKETS_SETTING: "1"})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=3)
    assert collect_sorted_rows(table.read()) == []
    table.upsert(rows(("a", 1), ("b", 2), (None, 3)))
    table.exchange(rows(("a", 1), (None, 3)), rows((None, 4), ("c", 5)))
    table.exchange(rows(("c", 5)), rows(("a", 6)))
    assert collect_sorted_rows(table.read()) == [(None, 4), ("a", 6), ("b", 2)]
    table.add(rows(("b", 1), ("b", 1), ("d", 1)))
    KeyedTable.started(table.path, rows(("ignored", 0)), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (None, 4),
        ("a", 6),
        ("b", 4),
        ("d", 1),
    ]
    assert collect_sorted_rows(table.read(before=1)) == [(None, 3), ("a", 1), ("b", 2)]
    assert parts(table.read()) == {("00000003", "_bucket=0")}
    assert len(parts(table.read(before=3))) == 3


def test_single_row_batch_reads_and_compacts_only_its_bucket(
    spark, tmp_path, rows, configure
):
    configure({BUCKETS_SETTING: "8"})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], snapshot_every=2)
    table.upsert(rows(*[(str(i), 0) for i in range(800)]))
    configure({BUCKETS_SETTING: "3"})
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_scratch_paths = set(scratch_dir.glob("*/*"))

    matched_df = table.matching(rows(("7", 1)), ["key"])
    [(_, bucket)] = parts(matched_df)
    assert "GreaterThanOrEqual(key,7),LessThanOrEqual(key,7)" in get_physical_plan(
        matched_df
    )
    for _ in range(2):
        table.add(rows(("7", 1)))
    assert {part for part in parts(table.read()) if part[0] != "00000000"} == {
        ("00000002", bucket)
    }
    assert 50 < spark.read.parquet(str(tmp_path / "00000002")).count() < 150
    assert dict(table.read().collect()) == {str(i): 2 * (i == 7) for i in range(800)}
    assert set(scratch_dir.glob("*/*")) == initial_scratch_paths


def test_incomplete_commit_is_ignored_and_retry_is_idempotent(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("a", 1)))
    table.add(rows(("a", 10)))
    (tmp_path / list_commit_folders(table)[-1] / "_SUCCESS").unlink()
    assert (table.next_commit(), collect_sorted_rows(table.read())) == (1, [("a", 1)])
    for _ in range(2):
        table.add(rows(("a", 10)), commit=1)
    assert collect_sorted_rows(table.read()) == [("a", 11)]


def test_exchange_writes_only_changed_rows(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("same", None), ("changed", 1), ("gone", 1), (None, 1)))
    expected = [(None, 1), ("changed", 2), ("new", 1), ("same", None)]
    table.exchange(table.read(), rows(*expected))
    assert collect_sorted_rows(table.read()) == expected
    assert (
        spark.read.parquet(str(tmp_path / list_commit_folders(table)[-1])).count() == 3
    )


def test_insert_new_deduplicates_within_and_across_batches(spark, tmp_path, rows):
    table = open_feed_table(spark, str(tmp_path), "text string, line_no long")
    table.snapshot_every = 2
    batches = [[("a", 1), ("a", 1)], [("a", 5)], [], [("a", 1), ("b", 3), ("a", 5)]]
    inserted = [
        collect_sorted_rows(
            table.insert_new(rows(*batch).toDF("text", "line_no"), batch_id)
        )
        for batch_id, batch in enumerate(batches)
    ]
    assert inserted == [[("a", 1)], [("a", 5)], [], [("b", 3)]]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 5), ("b", 3)]


def test_scratch_tables_are_staged_in_checkpoint_dir(spark):
    [file] = stage(spark.range(3, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(TargetError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )
