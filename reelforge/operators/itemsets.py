"""Frequent itemset mining with join-based Apriori (Agrawal and Srikant, VLDB 1994).

Baskets are never collected into a single row or self-joined. Each basket is only tested against
candidate itemsets, so even one that contains every item costs just one row per candidate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.operators.joins import join_with_fan_out, join_spread
from reelforge.operators.overlap import overlapping_pairs
from reelforge.sinks.scratch import stage

# Each supporting basket joins to all extensions of its itemset, so give each task fewer baskets.
_FAN_OUT = 10


def find_frequent_itemsets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_support` baskets.

    The result has `items`, sorted ascending, and the support count in `baskets`. `basket_items`
    must be a stored or staged table of distinct, non-null (`basket`, `item`) pairs.
    """
    frequent_pairs = stage(
        _find_frequent_pairs(basket_items, min_support), "item-pairs"
    )
    # An itemset is represented as a `prefix` and a last `item`, in ascending order of frequency.
    itemsets = frequent_pairs.select(
        F.array("rarer").alias("prefix"), "item", "baskets"
    )
    singletons = basket_items.select("basket", F.array("item").alias("prefix"))
    supporting_baskets = stage(
        _find_supporting_baskets(itemsets, singletons, basket_items), "holders"
    )
    candidates = stage(_generate_candidates(itemsets, frequent_pairs), "candidates")
    full_itemset = F.array_append("prefix", F.col("item"))
    while not candidates.isEmpty():
        prefix_baskets = supporting_baskets.select(
            "basket", full_itemset.alias("prefix")
        )
        supporting_baskets = stage(
            _find_supporting_baskets(candidates, prefix_baskets, basket_items),
            "holders",
        )
        support_counts = supporting_baskets.groupBy("prefix", "item").agg(
            F.count("*").alias("baskets")
        )
        level_itemsets = stage(
            support_counts.filter(F.col("baskets") >= min_support), "itemsets"
        )
        itemsets = itemsets.unionByName(level_itemsets)
        candidates = stage(
            _generate_candidates(level_itemsets, frequent_pairs), "candidates"
        )
    return itemsets.select(F.sort_array(full_itemset).alias("items"), "baskets")


def _find_frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return frequent pairs with the `rarer` item first, so common items have few extensions."""
    memberships = basket_items.selectExpr("item AS member", "basket AS `group`")
    pairs = overlapping_pairs(memberships, min_support)
    return pairs.selectExpr(
        "IF(groups_a <= groups_b, member_a, member_b) AS rarer",
        "IF(groups_a <= groups_b, member_b, member_a) AS item",
        "shared AS baskets",
    )


def _generate_candidates(
    level_itemsets: DataFrame, frequent_pairs: DataFrame
) -> DataFrame:
    """Extend each itemset by one item that is frequent with both its prefix and its last item."""
    itemsets = level_itemsets.selectExpr("prefix", "item AS rarer")
    extensions = join_spread(
        itemsets,
        frequent_pairs.select("rarer", "item"),
        ["rarer"],
        spread_by=["prefix"],
    )
    candidates = extensions.join(level_itemsets, ["prefix", "item"], "left_semi")
    return candidates.select(
        F.array_append("prefix", F.col("rarer")).alias("prefix"), "item"
    )


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """For each itemset, return every `basket` that contains both its `prefix` and last `item`."""
    itemsets = itemsets.select("prefix", "item")
    candidate_baskets = join_with_fan_out(
        prefix_baskets, itemsets, ["prefix"], spread_by=["basket"], fan_out=_FAN_OUT
    )
    return candidate_baskets.join(basket_items, ["basket", "item"], "left_semi")
