"""Tests that byte-level deduplication matches a brute-force count of all sliding windows."""

import random
from collections import Counter

import numpy as np
import pytest

from reelforge.llm.suffix_dedup import multikey_quicksort, remove_repeated_bytes
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_documents,
    generate_text,
    find_true_runs,
    texts_by_id,
    generate_vocabulary,
)


def brute_force(rows, length):
    texts = {doc_id: text.encode() for doc_id, text in texts_by_id(rows).items()}
    window_counts = Counter(
        data[i : i + length]
        for data in texts.values()
        for i in range(len(data) - length + 1)
    )
    results = {}
    for doc_id, data in texts.items():
        removed = [False] * len(data)
        for i in range(len(data) - length + 1):
            if window_counts[data[i : i + length]] > 1:
                removed[i : i + length] = [True] * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results[doc_id] = (
            doc_id,
            len(data),
            sum(removed),
            find_true_runs(removed),
            kept_bytes,
        )
    return results


@pytest.mark.parametrize(
    ("words", "length", "bucket_suffixes"),
    [
        (generate_vocabulary(400), 200, 60_000),
        (generate_vocabulary(400), 200, 20),
        (generate_vocabulary(400), 200, 3),
        (["a", "b", "é", "ab"], 24, 150),
        (generate_vocabulary(400), 3, 4_000),
    ],
)
def test_dedup_matches_brute_force(spark, configure, words, length, bucket_suffixes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(bucket_suffixes)})
    rows = generate_overlapping_documents(length, 50, words)
    result = remove_repeated_bytes(
        create_documents_df(spark, rows),
        min_length=length,
        bucket_suffixes=bucket_suffixes,
    )
    assert collect_by_id(result) == brute_force(rows, length)


def test_frequent_passage_is_deduplicated_exactly_across_buckets(spark):
    rng = random.Random(0)
    words = ["a", "b", "é", "\x00"]
    passage = generate_text(rng, 25, words)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 12, words)} {passage[: doc_id % 70]} {generate_text(rng, 12, words)}",
        )
        for doc_id in range(400)
    ]
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), min_length=40, bucket_suffixes=70
    )
    assert collect_by_id(result) == brute_force(rows, 40)


def test_min_length_is_inclusive_and_matches_do_not_cross_document_boundaries(spark):
    text = "".join(generate_vocabulary(200)).encode("ascii", "ignore").decode()
    at_min = text[:200]
    below_min = text[200:399]
    split_text = text[400:600]
    rows = [
        (1, f"<{at_min}>"),
        (2, f"[{at_min}]"),
        (3, f"<{below_min}>"),
        (4, f"[{below_min}]"),
    ]
    rows += [(5, split_text[:100]), (6, split_text[100:]), (7, split_text)]
    result = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, rows, partitions=1))
    )
    assert [result[doc_id].n_removed for doc_id in range(1, 8)] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
    ]
    assert (result[1].kept, result[2].kept) == (b"<>", b"[]")


@pytest.mark.parametrize("rows", [0, 1, 2, 500])
def test_multikey_quicksort_orders_rows_with_many_ties(rows):
    keys = np.random.default_rng(rows).integers(3, size=(rows, 6)).astype(np.uint64)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())
