"""Test that salted joins match regular joins and balance rows across partitions."""

import pytest
from pyspark.sql import functions as F

from reelforge.operators.joins import (
    SaltedTable,
    find_hot_keys,
    join_spread,
    join_with_suffixes,
)
from tests.support import assert_rows, create_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 20 + ["rare", "lone"]
    facts_df = create_df(spark, enumerate(keys), "row long, key string")
    lookup_df = create_df(
        spark, [("hot", 1), ("hot", 2), ("rare", 3), (None, 4)], "key string, value int"
    )
    hot_keys = find_hot_keys(facts_df, ["key"])
    assert {
        num_salts: len(hashes) for num_salts, hashes in hot_keys.hashes.items()
    } == {16: 1, 8: 2}
    joined_df = join_spread(facts_df, lookup_df, ["key"], spread_by=["row"], how=how)
    assert_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_distributed_across_partitions(spark, no_broadcasts, hot_key):
    row_id = F.col("id")
    facts_df = spark.range(600_000).withColumn(
        "key", F.when(row_id < 400_000, hot_key).otherwise(row_id)
    )
    lookup_df = spark.range(10).groupBy(row_id.alias("key")).count()
    joined_df = join_spread(facts_df, lookup_df, ["key"], spread_by=["id"], how="left")
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("count")
    )
    partition_sizes = [partition.rows for partition in partition_stats_df.collect()]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 150_000


def test_small_lookup_is_broadcast_without_salting(spark):
    facts_df = spark.range(10**9).withColumn("key", F.col("id") % 2)
    plan = get_physical_plan(
        join_spread(facts_df, spark.range(5).toDF("key"), ["key"], spread_by=["id"])
    )
    assert "BroadcastHashJoin" in plan and "salt" not in plan


def test_salted_table_is_not_reshuffled(spark, no_broadcasts):
    facts_df = spark.range(100).withColumn("key", F.col("id") % 7)
    lookup_df = spark.range(7).toDF("key")
    with SaltedTable(facts_df, ["key"], spread_by=["id"]) as table:
        joined_df = table.join(lookup_df)
        plan_above_cache_scan = get_physical_plan(joined_df).partition(
            "InMemoryTableScan"
        )[0]
        assert "Exchange" not in plan_above_cache_scan
        assert joined_df.count() == 100


def test_rejects_mismatched_join_key_types(spark):
    facts_df = create_df(spark, [(1,)], "key long")
    lookup_df = create_df(spark, [(1,)], "key int")
    with pytest.raises(ValueError, match="bigint and int"):
        join_spread(facts_df, lookup_df, ["key"], spread_by=["key"])


@pytest.mark.parametrize("match_nulls", [False, True])
def test_join_suffixes_shared_columns_and_is_optionally_null_safe(spark, match_nulls):
    facts_df = create_df(
        spark, [("a", 1), ("a", 2), (None, 3)], "key string, value int"
    )
    lookup_df = create_df(spark, [("a", 8), (None, 9)], "key string, value int")
    joined_df = join_with_suffixes(
        facts_df,
        lookup_df,
        "key",
        ("_left", "_right"),
        spread_by=["value"],
        match_nulls=match_nulls,
    )
    assert joined_df.columns == ["key", "value_left", "value_right"]
    assert collect_sorted_rows(joined_df) == [(None, 3, 9)] * match_nulls + [
        ("a", 1, 8),
        ("a", 2, 8),
    ]
