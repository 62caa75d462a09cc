"""Algorithms on the co-membership graph, where members are neighbours if they share a group.

Edges are never materialised, since a group of n members would produce n^2 of them. Instead, values
are propagated from members to their groups and back, which costs one row per membership.

Every function takes a stored or staged table of distinct, non-null (`member`, `group`) pairs.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.operators.joins import SaltedTable, hot_key_rows, join_spread
from reelforge.operators.overlap import correcting_groups
from reelforge.sinks.commits import AppendTable
from reelforge.sinks.scratch import new_scratch_path, stage

_STEPS_PER_STAGE = 4
# Most searches finish within this many hops and would not benefit from pruning their tables.
_SHALLOW_SEARCH_HOPS = 8
# Groups larger than the hot key threshold divided by this factor are not expanded per member.
_NEIGHBOURS_FAN_OUT = 40


def compute_page_rank(
    memberships: DataFrame, damping: float, num_iterations: int
) -> DataFrame:
    """Return each `member`'s degree (`neighbours`) and PageRank `score` after `num_iterations`.

    Scores are initialised uniformly. Isolated members' scores are redistributed to all members.
    """
    links = _build_weighted_links(memberships)
    with (
        SaltedTable(links.drop("weight"), ["member"], spread_by=["hub"]) as by_member,
        SaltedTable(links, ["hub"], spread_by=["member"]) as by_hub,
    ):

        def sum_over_neighbours(values: DataFrame) -> DataFrame:
            hubs = by_member.join(values).groupBy("hub")
            hub_totals = hubs.agg(
                F.sum("value").alias("total"), F.count("*").alias("size")
            )
            return (
                by_hub.join(hub_totals)
                .groupBy("member")
                .agg(
                    F.sum(F.col("weight") * F.col("total")).alias("inflow"),
                    F.sum(F.col("weight") * F.col("size")).alias("neighbours"),
                )
            )

        members = memberships.select("member", F.lit(0.0).alias("value")).distinct()
        degrees = stage(sum_over_neighbours(members).drop("inflow"), "degrees")
        num_members, num_isolated = degrees.agg(
            F.count("*"), F.count_if(F.col("neighbours") == 0)
        ).first()
        base_scores = _iter_base_scores(max(num_members, 1), num_isolated, damping)
        scores = degrees.withColumn("score", F.lit(next(base_scores)))
        outflow = F.coalesce(F.try_divide("score", "neighbours"), F.lit(0.0)).alias(
            "value"
        )
        for iteration in range(1, num_iterations + 1):
            score = (next(base_scores) + damping * F.col("inflow")).alias("score")
            contributions = sum_over_neighbours(scores.select("member", outflow))
            scores = contributions.select("member", "neighbours", score)
            if iteration % _STEPS_PER_STAGE == 0 or iteration == num_iterations:
                scores = stage(scores, "scores")
    return scores


def _build_weighted_links(memberships: DataFrame) -> DataFrame:
    """Build (`member`, `hub`, `weight`) links that count each neighbour exactly once.

    Every group is a hub of weight 1, which counts a neighbour once per shared group. Correcting
    groups offset this overcounting. Finally, a singleton hub per member cancels the member's
    contribution to itself through its other hubs.
    """
    group_links = memberships.selectExpr(
        "member", "to_json(struct(`group`)) AS hub", "1L AS weight"
    )
    corrected_links = stage(group_links.union(correcting_groups(memberships)), "links")
    self_links = corrected_links.groupBy("member").agg(
        F.to_json(F.struct("member")), -F.sum("weight")
    )
    return corrected_links.union(self_links)


def _iter_base_scores(
    num_members: int, num_isolated: int, damping: float
) -> Iterator[float]:
    """Yield the base score all members get in each iteration, equal to an isolated member's."""
    score = 1 / num_members
    while True:
        yield score
        score = (1 - damping + damping * num_isolated * score) / num_members


def compute_hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each `member` reachable from `sources`, with its shortest distance in `hops`.

    Runs a breadth-first search until the frontier is empty, storing each level. In a deep search,
    whenever half of the remaining members have been visited, their rows are pruned from the
    tables scanned on every hop.
    """
    spark = memberships.sparkSession
    initial_frontier = sources.selectExpr("member", "0L AS hops")
    levels = AppendTable(
        spark, new_scratch_path(spark, "levels"), initial_frontier.schema
    )
    previous_frontier = frontier = levels.append(initial_frontier, 0)
    hops, frontier_size = 0, frontier.count()
    while frontier_size:
        num_members = memberships.select("member").distinct().count()
        first_hop = hops
        num_visited = 0
        prune_threshold = max(num_members / 2, hot_key_rows(spark))
        with (
            SaltedTable(memberships, ["member"], spread_by=["group"]) as by_member,
            SaltedTable(memberships, ["group"], spread_by=["member"]) as by_group,
        ):
            while frontier_size and (
                hops < _SHALLOW_SEARCH_HOPS or num_visited < prune_threshold
            ):
                hops += 1
                groups = (
                    by_member.join(frontier, "left_semi").select("group").distinct()
                )
                neighbours = (
                    by_group.join(groups, "left_semi").select("member").distinct()
                )
                # A neighbour of the frontier is unvisited, or in the current or previous frontier.
                unvisited = neighbours.join(
                    frontier.union(previous_frontier), "member", "left_anti"
                )
                previous_frontier = frontier
                frontier = levels.append(
                    unvisited.withColumn("hops", F.lit(hops)), hops
                )
                frontier_size = frontier.count()
                num_visited += frontier_size
        if frontier_size:
            visited = levels.read(since=first_hop).filter(F.col("hops") < hops)
            remaining_memberships = join_spread(
                memberships, visited, ["member"], spread_by=["group"], how="left_anti"
            )
            memberships = stage(remaining_memberships, "unreached")
    return levels.read()


def score_shared_neighbours(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Compute the `shared` neighbour count and Adamic-Adar score of each member pair (`a`, `b`).

    A neighbour in n groups has weight 1 / log2(n), and one in a single group is ignored. `weight`
    sums over the shared neighbours and `weight_a` over all neighbours of `a`. Large groups are not
    expanded per member: members of the same set of large groups are aggregated into one `crowd`.
    """
    group_sizes = memberships.groupBy("group").count()
    large_groups = group_sizes.filter(
        F.col("count") > hot_key_rows(pairs.sparkSession, _NEIGHBOURS_FAN_OUT)
    )
    large_groups = stage(
        large_groups.select("group", F.xxhash64("group").alias("crowd")), "huge-groups"
    )
    flagged_df = join_spread(
        memberships, large_groups, ["group"], spread_by=["member"], how="left"
    )
    member_weights = flagged_df.groupBy("member").agg(
        F.try_divide(F.lit(1), F.log2(F.count("*")))
        .cast("decimal(18, 12)")
        .alias("weight"),
        F.zeroifnull(F.bit_xor("crowd")).alias("crowd"),
    )
    # List each group's neighbours: one row per member, or one per `crowd` for large groups.
    neighbours = flagged_df.withColumn(
        "neighbour", F.when(F.isnull("crowd"), F.col("member"))
    ).drop("crowd")
    group_neighbours = stage(
        join_spread(
            neighbours,
            member_weights.dropna(),
            ["member"],
            spread_by=["group"],
            keys_like=memberships,
        )
        .groupBy("group", "crowd", "neighbour")
        .agg(F.count("*").alias("size"), F.sum("weight").alias("weight")),
        "neighbours-given",
    )
    endpoints = stage(
        pairs.selectExpr("a", "b", "stack(2, a, 1, b, 2) AS (member, side)"),
        "pair-ends",
    )
    pair_groups = stage(
        join_spread(memberships, endpoints, ["member"], spread_by=["group"]),
        "pair-groups",
    )
    crowd_mask = F.expr("max(IF(is_crowd, sides, 0)) OVER (PARTITION BY a, b, crowd)")
    pair_neighbours = (
        join_spread(pair_groups, group_neighbours, ["group"], spread_by=["a", "b"])
        .filter("neighbour IS NULL OR neighbour NOT IN (a, b)")
        .groupBy("a", "b", "crowd", "neighbour", "size", "weight")
        .agg(F.bit_or("side").alias("sides"))
        .groupBy("a", "b", "crowd", F.isnull("neighbour").alias("is_crowd"), "sides")
        .agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
        .withColumn("as_crowd", crowd_mask)
    )

    def sum_for_sides(column: str, side_mask: int) -> Column:
        """Sum `column` over neighbours common to all sides in `side_mask` (1 = a, 2 = b).

        Skips individual neighbours whose whole `crowd` is already counted.
        """
        matches_all_sides = F.expr(f"(sides | as_crowd) & {side_mask} = {side_mask}")
        should_count = F.col("is_crowd") == F.expr(
            f"as_crowd & {side_mask} = {side_mask}"
        )
        return F.sum(
            F.when(matches_all_sides & should_count, F.col(column)).otherwise(0)
        )

    return pair_neighbours.groupBy("a", "b").agg(
        sum_for_sides("size", 3).alias("shared"),
        sum_for_sides("weight", 3).cast("double").alias("weight"),
        sum_for_sides("weight", 1).cast("double").alias("weight_a"),
    )
