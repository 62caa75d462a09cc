"""Test operators that avoid all-pairs enumeration against brute-force results."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelforge.operators.components import connected_components
from reelforge.operators.itemsets import find_frequent_itemsets
from reelforge.operators.joins import HOT_KEY_SETTING
from reelforge.operators.near_match import (
    explode_index_keys,
    filter_match_candidates,
    explode_probe_keys,
)
from reelforge.operators.network import (
    compute_hop_distances,
    compute_page_rank,
    score_shared_neighbours,
)
from reelforge.operators.unions import compute_union_sizes
from reelforge.plans.movies.identity import match_unlinked_pages
from tests.support import (
    assert_rows,
    create_df,
    make_metadata_cells,
    make_metadata_rows,
    make_page_rows,
    write_tables,
)

LETTERS = "ab\U00020000"


def generate_groups(seed, members=30, groups=40):
    rng = random.Random(seed)
    sizes = [
        members,
        members - 2,
        members // 2,
        *(rng.randint(1, 6) for _ in range(groups)),
    ]
    return [sorted(rng.sample(range(members), size)) for size in sizes]


def create_memberships_df(spark, groups):
    rows = [
        (member, group_id) for group_id, group in enumerate(groups) for member in group
    ]
    return create_df(spark, rows, "member long, `group` long")


@pytest.mark.parametrize("hot_key_rows", ["4", "160", "10000"])
def test_shared_neighbour_scores_are_exact_across_hot_key_thresholds(
    spark, configure, hot_key_rows
):
    configure({HOT_KEY_SETTING: hot_key_rows})
    groups = generate_groups(6, members=40)[2:]
    group_counts = Counter(itertools.chain(*groups))
    neighbours = defaultdict(set)
    for group in groups:
        for member in group:
            neighbours[member].update(group)

    def compute_weights(members):
        return [
            1 / math.log2(group_counts[member])
            for member in members
            if group_counts[member] > 1
        ]

    pairs = [
        (a, b)
        for a in neighbours
        for b in neighbours.keys() - neighbours[a]
        if compute_weights(neighbours[a] - {a})
    ]
    shared_weights = {
        (a, b): compute_weights(neighbours[a] & neighbours[b]) for a, b in pairs
    }
    scores_df = score_shared_neighbours(
        create_df(spark, pairs, "a long, b long"), create_memberships_df(spark, groups)
    )
    expected = [
        (*pair, len(weights), sum(weights, 0.0))
        for pair, weights in shared_weights.items()
    ]
    assert_rows(scores_df.drop("weight_a"), expected)


def test_hop_distances_on_long_chain_with_pruning(spark, as_if_large):
    chain = [[member, member + 1, 100 + member] for member in range(14)]
    distances_df = compute_hop_distances(
        create_memberships_df(spark, chain), create_df(spark, [(0,)], "member long")
    )
    off_chain_distances = [(100 + member, member + 1) for member in range(14)]
    assert_rows(distances_df, [*zip(range(15), range(15)), *off_chain_distances])


def test_union_sizes_do_not_expand_large_group_per_owner(spark):
    large_group_df = spark.range(200_000).selectExpr("id AS member", "-1L AS `group`")
    memberships_df = large_group_df.union(
        create_memberships_df(spark, [[5, -7], [-7, -8, 9]])
    )
    large_group_owners_df = spark.range(50_000).selectExpr(
        "id AS owner", "-1L AS `group`", "200000L AS size"
    )
    small_group_owners_df = create_df(
        spark, [(0, 0, 2), (0, 1, 3), (-1, 0, 2), (-1, 1, 3)], "a long, b long, c long"
    )
    sizes_df = compute_union_sizes(
        large_group_owners_df.union(small_group_owners_df), memberships_df
    )
    assert_rows(
        sizes_df.groupBy("members").count(), [(4, 1), (200_000, 49_999), (200_002, 1)]
    )


@pytest.mark.parametrize("hot_key_rows", ["4", "160", "10000"])
def test_page_rank_counts_each_neighbour_once(spark, configure, hot_key_rows):
    configure({HOT_KEY_SETTING: hot_key_rows})
    groups = [
        *generate_groups(4)[2:],
        [100],
        [101],
        [101],
        [102, 103],
        [102, 103],
        [102, 103],
    ]
    adjacency = defaultdict(set)
    for group in groups:
        for member in group:
            adjacency[member] |= set(group) - {member}
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(5):
        dangling_mass = sum(
            scores[member] for member, neighbours in adjacency.items() if not neighbours
        )
        scores = {
            member: (0.15 + 0.85 * dangling_mass) / len(scores)
            + 0.85
            * sum(
                scores[neighbour] / len(adjacency[neighbour])
                for neighbour in neighbours
            )
            for member, neighbours in adjacency.items()
        }
    expected = [
        (member, len(adjacency[member]), score) for member, score in scores.items()
    ]
    assert_rows(
        compute_page_rank(create_memberships_df(spark, groups), 0.85, 5), expected
    )


def test_page_rank_avoids_pair_explosion_in_large_overlapping_groups(spark):
    memberships_df = spark.range(90_000).selectExpr(
        "id AS member", "explode(sequence(0, 2)) AS `group`"
    )
    ranks_df = compute_page_rank(
        memberships_df.filter("pmod(member, 4) != `group`"), 0.85, 1
    )
    summary_df = ranks_df.selectExpr("min(neighbours)", "max(neighbours)", "sum(score)")
    assert_rows(summary_df, [(89_999, 89_999, 1.0)])


def test_hop_distances_use_shortest_path_in_cycle(spark):
    cycle = [[member, (member + 1) % 9] for member in range(9)]
    distances_df = compute_hop_distances(
        create_memberships_df(spark, [*cycle, [20, 21]]),
        create_df(spark, [(0,)], "member long"),
    )
    assert_rows(
        distances_df, [(member, min(member, 9 - member)) for member in range(9)]
    )


def test_connected_components_on_long_chain_and_large_star(spark, as_if_large):
    chain = [(node, node + 1) for node in range(300)]
    star = [(node, 1_000) for node in range(1_001, 1_100)]
    edges_df = create_df(
        spark, [*chain, *star, (2_000, 2_000), (2_001, None)], "node long, other long"
    )
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(301)),
        set(range(1_000, 1_100)),
    ]


def test_finds_frequent_itemsets_of_every_size(spark):
    baskets = generate_groups(5, members=10, groups=60)
    support_counts = Counter(
        itemset
        for basket in baskets
        for size in range(2, len(basket) + 1)
        for itemset in itertools.combinations(basket, size)
    )
    expected = [
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert max(len(itemset) for itemset, _ in expected) >= 5
    assert_rows(
        find_frequent_itemsets(
            create_memberships_df(spark, baskets).toDF("item", "basket"), 4
        ),
        expected,
    )


def generate_one_edit_variants(text):
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    edits = itertools.product(splits, ["", *LETTERS], (0, 1))
    return {prefix + char + suffix[skip:] for (prefix, suffix), char, skip in edits}


def test_strings_share_edit_key_iff_within_one_edit(spark):
    short_texts = [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(LETTERS, repeat=n)
    ]
    texts = short_texts + ["a" * 62 + text for text in short_texts[:12]]

    texts_df = create_df(
        spark, [(text, text) for text in texts], "name string, text string"
    )
    index_df = explode_index_keys(texts_df.toDF("found", "text"), "text")
    matches_df = explode_probe_keys(texts_df, "text").join(index_df, "edit_key")
    expected = [
        (a, b, int(a != b))
        for a in texts
        for b in generate_one_edit_variants(a) & set(texts)
    ]
    assert_rows(matches_df.groupBy("name", "found").min("edits"), expected)


@pytest.mark.parametrize("probe", ["a", "ab", "abcde", "abcdef"])
def test_candidate_filter_keeps_all_strings_within_one_edit(spark, probe):
    variants = generate_one_edit_variants(probe) - {""}
    candidates_df = create_df(spark, zip([*variants, "z" * 6]), "text string")
    assert_rows(
        filter_match_candidates(
            candidates_df, create_df(spark, [(probe,)], "text string"), "text"
        ),
        zip(variants),
    )


def test_long_title_matching_considers_last_character(spark, tmp_path):
    title = "Long é " * 1_000
    date_fields = {"release_date": "1990-01-01"}
    data_dir = write_tables(
        tmp_path,
        wiki_records=make_page_rows(
            {"Director": "Ann", "title": title, "Released": "1991"}
        ),
        film_metadata=make_metadata_rows(
            make_metadata_cells(1, title=f"{title}xy", **date_fields),
            make_metadata_cells(2, title=f"{title}x", **date_fields),
        ),
    )
    assert_rows(match_unlinked_pages(spark, data_dir), [(0, 2, 1, 1)])
