"""Test pairwise rank correlations against a pure Python reference implementation."""

import random
from itertools import combinations
from statistics import StatisticsError, correlation

from reelforge.operators.correlation import compute_rank_correlations
from tests.support import assert_rows, create_df


def spearman(pairs):
    try:
        return correlation(
            [a for a, _ in pairs], [b for _, b in pairs], method="ranked"
        )
    except StatisticsError:
        return None


def test_rank_correlations_use_pairwise_complete_rows(spark, as_if_large):
    rng = random.Random(0)
    column_specs = {
        "a.b": ("double", lambda i: rng.choice([None, i + rng.gauss(0, 80)])),
        "constant": ("double", lambda i: 0.1),
        "huge": ("long", lambda i: 2**60 - i // 3),
        "once": ("double", lambda i: 1.0 if i == 7 else None),
        "unknown": ("double", lambda i: None),
        "value": (
            "double",
            lambda i: rng.choice([None, 0.0, -0.0, 5.0, float("inf"), i / 9]),
        ),
    }
    rows = [
        (i, *(generate(i) for _, generate in column_specs.values())) for i in range(400)
    ]
    schema = ", ".join(
        ["id long", *(f"`{name}` {dtype}" for name, (dtype, _) in column_specs.items())]
    )
    expected = []
    for (index_a, name_a), (index_b, name_b) in combinations(
        enumerate(column_specs, 1), 2
    ):
        pairs = [
            (row[index_a], row[index_b])
            for row in rows
            if None not in (row[index_a], row[index_b])
        ]
        expected.append((name_a, name_b, len(pairs), spearman(pairs)))
    assert_rows(
        compute_rank_correlations(
            create_df(spark, rows, schema), "id", list(column_specs)
        ),
        expected,
    )
