"""Tests that word-level deduplication matches a brute-force sliding-window scan."""

import numpy as np
import pytest

from reelforge.llm import arrays
from reelforge.llm.fm_index import FmIndex, WaveletTree
from reelforge.llm.substring_dedup import remove_repeated_words
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_documents,
    find_true_runs,
    texts_by_id,
    generate_vocabulary,
    split_words,
)


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in texts_by_id(rows).items():
        words = split_words(text)
        removed = [False] * len(words)
        for i in range(len(words) - window + 1):
            if (ngram := tuple(words[i : i + window])) in seen:
                removed[i : i + window] = [True] * window
            seen.add(ngram)
        kept_words = [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]
        results[doc_id] = (
            len(words),
            sum(removed),
            find_true_runs(removed),
            kept_words,
        )
    return results


@pytest.mark.parametrize(
    ("words", "window", "shard_passages"),
    [
        (generate_vocabulary(400), 20, 20_000),
        (generate_vocabulary(400), 20, 15),
        (["a", "b", "é"], 8, 100),
    ],
)
def test_dedup_matches_brute_force(spark, as_if_large, words, window, shard_passages):
    rows = generate_overlapping_documents(window, 50, words)
    result = remove_repeated_words(
        create_documents_df(spark, rows), window=window, shard_passages=shard_passages
    )
    actual = {
        doc_id: (row.n_words, row.n_removed, row.spans, split_words(row.text))
        for doc_id, row in collect_by_id(result).items()
    }
    assert actual == brute_force_dedup(rows, window)


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    rows = [
        (2, " Start\n\na  b\tc end\n"),
        (1, "a b c\n"),
        (3, "A b c a b c"),
        (4, None),
    ]
    result = collect_by_id(
        remove_repeated_words(create_documents_df(spark, rows), window=3)
    )
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "a b c\n",
        " Start\n\nend\n",
        "A b c ",
        "",
    ]
    result = collect_by_id(
        remove_repeated_words(
            create_documents_df(spark, rows), window=3, keep_layout=False
        )
    )
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "a b c",
        "Start end",
        "A b c",
        "",
    ]


def test_wavelet_tree_range_count_and_range_minimum():
    rng = np.random.default_rng(0)
    values = rng.integers(37, size=640)
    tree = WaveletTree(values)
    targets = rng.integers(37, size=200)
    starts = rng.integers(640, size=200)
    stops = rng.integers(starts + 1, 641)
    subarrays = [values[start:stop] for start, stop in zip(starts, stops)]
    counts = tree.descend(targets, stops) - tree.descend(targets, starts)
    assert counts.tolist() == [
        (subarray == value).sum() for subarray, value in zip(subarrays, targets)
    ]
    assert tree.minimum(np.stack([starts, stops])).tolist() == [
        subarray.min() for subarray in subarrays
    ]


def test_matching_statistics_equal_longest_matches_in_earlier_texts():
    rng = np.random.default_rng(1)
    texts = [
        "".join(rng.choice(list("012"), size)) for size in rng.integers(30, size=25)
    ]
    symbols = np.array(list("".join(texts)), int)
    offsets = arrays.offsets_of([len(text) for text in texts])
    text_ids = arrays.offsets_to_row_indices(offsets)
    stops = arrays.concat_ranges(1, np.diff(offsets))
    expected = [
        sum(
            texts[text_id][start:stop] in " ".join(texts[:text_id])
            for start in range(stop)
        )
        for text_id, stop in zip(text_ids, stops)
    ]
    index = FmIndex(symbols, offsets)
    assert (
        index.matching_statistics(symbols, offsets, text_ids, stops).tolist()
        == expected
    )
