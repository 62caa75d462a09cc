"""Tests that SimHash fingerprints and near-duplicate clusters match an all-pairs reference."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from reelforge.llm.forests import find_components
from reelforge.llm.simhash import link_fingerprints, near_duplicate_classes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    texts_by_id,
    generate_vocabulary,
    split_words,
)
from tests.support import create_df


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_component_representatives(fingerprints, max_distance):
    """Map each key of `fingerprints` to the smallest key in its connected component.

    Two fingerprints share an edge if their Hamming distance is at most `max_distance`.
    """
    representatives = {}
    for root in sorted(fingerprints):
        queue = [] if root in representatives else [root]
        representatives.setdefault(root, root)
        for key in queue:
            for candidate in fingerprints.keys() - representatives.keys():
                if (
                    (fingerprints[key] ^ fingerprints[candidate]) % 2**64
                ).bit_count() <= max_distance:
                    representatives[candidate] = root
                    queue.append(candidate)
    return representatives


def test_near_duplicate_clusters_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    words = generate_vocabulary(500)
    texts = ["One", "one TWO three", "a b c d", "A\tb\nc  d ", "É é"]
    for _ in range(15):
        doc_words = generate_text(rng, 400, words).split()
        for _ in range(rng.randint(1, 8)):
            texts += [" ".join(doc_words)] * rng.randint(1, 2)
            doc_words[rng.randrange(400)] = "edited"
    rows = [*zip(rng.sample(range(900), len(texts)), texts), *EDGE_CASE_ROWS]
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in texts_by_id(rows).items()
    }
    expected = find_component_representatives(fingerprints, 4)

    actual = collect_by_id(near_duplicate_classes(create_documents_df(spark, rows)))
    assert {
        doc_id: row.fingerprint % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    assert actual[9_002][1:] == (0, -7)


@pytest.mark.parametrize(
    ("segments", "distance", "block_size", "edges_per_task"),
    [(2, 4, 1_024, 10_000), (3, 4, 5, 10_000), (4, 6, 5, 10), (8, 3, 1_024, 10_000)],
)
def test_components_are_exact_across_configs(
    spark, segments, distance, block_size, edges_per_task
):
    rng, values = random.Random(segments), []
    for _ in range(20):
        cluster = [rng.getrandbits(64)]
        for _ in range(rng.choice([3, 10, 60])):
            flipped_bits = rng.sample(
                range(64), rng.randint(distance - 1, distance + 1)
            )
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        values += [value - 2**63 for value in cluster]
    fingerprints = {value: value for value in values}
    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, segments, block_size)
    actual = fingerprints | dict(find_components(edges, edges_per_task).collect())
    expected = find_component_representatives(fingerprints, distance)
    component_pairs = {(actual[value], expected[value]) for value in fingerprints}
    assert (
        len(component_pairs) == len(set(actual.values())) == len(set(expected.values()))
    )


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    values = {
        (1 << high_bit | 1 << low_bit,)
        for high_bit in range(60)
        for low_bit in range(high_bit)
    }
    edges = link_fingerprints(
        create_df(spark, values, "fingerprint long"), 4, block_size=200
    )
    assert len(values) - 1 <= edges.count() <= 8 * len(values)
