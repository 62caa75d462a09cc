"""Exact distinct counts over unions of groups, where one huge group may appear in many unions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.dedup import keep_last
from reelforge.operators.joins import join_spread
from reelforge.sinks.scratch import stage


def compute_union_sizes(owner_groups: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the distinct `members` across all groups of each `owner`.

    `owner_groups` has `owner`, `group` and the group's `size`; `memberships` has distinct `group`
    and `member` pairs. Both must be stored or staged. An owner's largest group contributes its
    precomputed size. Only the other groups are expanded to members, which are then anti-joined
    against the largest group.
    """
    largest_groups = keep_last(owner_groups, ["owner"], ["size", "group"])
    largest_groups = stage(
        largest_groups.selectExpr("owner", "`group` AS largest", "size"),
        "largest-groups",
    )
    with_largest = join_spread(
        owner_groups.drop("size"), largest_groups, ["owner"], spread_by=["group"]
    )
    other_groups = with_largest.filter(F.col("group") != F.col("largest"))
    extra_counts = (
        join_spread(memberships, other_groups, ["group"], spread_by=["member"])
        .selectExpr("owner", "largest AS `group`", "member")
        .join(memberships, ["group", "member"], "left_anti")
        .groupBy("owner")
        .agg(F.count_distinct("member").alias("extra"))
    )
    union_size = F.col("size") + F.zeroifnull("extra")
    return largest_groups.join(extra_counts, "owner", "left").select(
        "owner", union_size.alias("members")
    )
