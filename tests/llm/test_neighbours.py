"""Tests that the permutation index has high recall against brute force and exact scores."""

import math

import numpy as np
import pytest

from reelforge.llm.neighbours import PermutationIndex, PivotInvertedIndex
from tests.support import create_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("spread_of_norms", [0.0, 1.0])
def test_recall_against_brute_force(spark, spread_of_norms):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4_000, 32)) * rng.lognormal(
        0, spread_of_norms, (4_000, 1)
    )
    vectors = create_df(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    queries = vectors.filter("vec_id % 20 = 0")
    index = PermutationIndex.build(vectors, part_rows=1_500)
    actual = index.search(queries, block_rows=150).collect()

    dot_products = matrix @ matrix.T
    np.fill_diagonal(dot_products, -np.inf)
    nearest = np.argsort(-dot_products[::20])[:, :20]
    expected = {
        (20 * i, vec_id) for i, vec_ids in enumerate(nearest) for vec_id in vec_ids
    }
    recall = len(expected & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected
    )
    assert len(actual) == len(expected) and recall >= 0.95
    assert index.measure_recall(queries, block_rows=150) == pytest.approx(recall)
    assert [row.score for row in actual] == pytest.approx(
        [dot_products[row.query_id, row.vec_id] for row in actual], rel=1e-12
    )


def test_routing_prunes_partitions_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    matrix = np.repeat(rng.normal(size=(30, 32)), 100, axis=0)
    matrix += rng.normal(0, 0.2, (3_000, 32))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors = create_df(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    queries = vectors.filter("vec_id % 20 = 0")
    index = PermutationIndex.build(vectors, n_pivots=120, prefix=8, part_rows=75)
    assert (
        index.route(queries, k=20, recall=0.98).count()
        < queries.count() * index.parts / 3
    )
    assert index.measure_recall(queries) >= 0.95


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    matrix = np.random.default_rng(1).normal(size=(900, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[::3] = matrix[0]
    vectors = create_df(spark, enumerate(matrix.tolist()), EMBEDDING_SCHEMA)
    result = PermutationIndex.build(vectors, part_rows=200).search(
        vectors.filter("vec_id = 6"), k=4
    )
    assert [row[1:3] for row in sorted(result.collect())] == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]], 4
    )
    vectors = create_df(spark, rows, EMBEDDING_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS score"
    )
    assert sorted(PermutationIndex.build(vectors).search(vectors).collect()) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -3.0),
    ]


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(2)
    prefixes = np.array([rng.permutation(30)[:6] for _ in range(50)])
    ranks = np.full((50, 30), 6)
    np.put_along_axis(ranks, prefixes, np.arange(6), axis=1)
    expected = np.abs(ranks - ranks[7]).sum(axis=1)
    assert (
        PivotInvertedIndex(prefixes).footrules(prefixes[7]).tolist()
        == expected.tolist()
    )
