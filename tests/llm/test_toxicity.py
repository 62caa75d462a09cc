"""Tests that toxicity scoring uses exact nearest neighbours and is accurate on held-out labels."""

import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelforge.llm import arrays
from reelforge.llm.block_max import BlockMaxIndex
from reelforge.llm.corpus import read_labels
from reelforge.llm.queries import toxicity_scores
from reelforge.llm.scan_index import ScanIndex
from reelforge.llm.toxicity import score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    labels,
    generate_text,
    texts_by_id,
    generate_vocabulary,
)

# Synthetic placeholders for abusive terms.
INSULTS = ["zorg", "Zorgling", "quux", "QUUXES", "wix"]


def test_accuracy_and_calibration_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    eval_df = toxicity_scores(spark, folder).join(
        read_labels(spark, folder, "toxic"), "doc_id"
    )
    errors = F.abs(F.col("predicted") - F.col("label")), F.col("score") - F.col("label")
    error_rate, bias = eval_df.filter("held_out").agg(*map(F.avg, errors)).first()
    assert error_rate < 0.02 and abs(bias) < 0.02


def test_flags_long_document_with_few_trailing_toxic_terms(spark):
    rng = random.Random(0)
    words = generate_vocabulary(300)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 60, words)} {generate_text(rng, 3 * (doc_id % 5 == 0), INSULTS)}!",
        )
        for doc_id in range(400)
    ]
    rows += [(500, f"{generate_text(rng, 40_000, words)} Zorg, quux."), *EDGE_CASE_ROWS]
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    label_rows += [(None, 1), (301, None), (302, 0), (302, 1), (777, 1), label_rows[0]]
    scored = collect_by_id(
        score_toxicity(
            create_documents_df(spark, rows),
            labels(spark, label_rows),
            max_examples=100,
        )
    )

    assert scored.keys() == texts_by_id(rows).keys()
    flagged = {doc_id for doc_id, row in scored.items() if row.score >= 0.5}
    assert flagged == {*range(0, 400, 5), 500}
    assert all(
        neighbour.example_id % 5 == 0 and neighbour.label == 1
        for neighbour in scored[500].evidence
    )
    assert scored[-7][1:] == scored[9_001][1:] and scored[-7].evidence == []


def test_terms_below_evidence_threshold_still_retrieve_examples(spark):
    rng = random.Random(2)
    words = generate_vocabulary(300)
    texts = [
        f"{generate_text(rng, 5, words)} {generate_text(rng, 6, INSULTS)}"
        for _ in range(2)
    ]
    texts += [generate_text(rng, 11, words) for _ in range(28)]
    labels_df = labels(spark, [(doc_id, int(doc_id < 2)) for doc_id in range(30)])
    rows = [*enumerate(texts), (100, texts[0]), (101, texts[9]), (102, "")]
    scored = collect_by_id(score_toxicity(create_documents_df(spark, rows), labels_df))

    assert scored[100].score > 0.5 > max(scored[101].score, scored[102].score)
    assert tuple(scored[100].evidence[0]) == (0, 1, pytest.approx(1))
    assert scored[100][1:] == scored[0][1:] and scored[102].evidence == []


@pytest.mark.parametrize("rules", [{"min_evidence": 0, "min_odds_ratio": 1}, {}])
def test_cosine_similarity_over_all_terms_matches_brute_force(spark, rules):
    rng = random.Random(1)
    words = [first + second for first in "abcdefgh" for second in "ijklmn"]
    texts = [generate_text(rng, 30, words) for _ in range(150)]
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    docs = create_documents_df(spark, list(enumerate(texts)))
    scored = score_toxicity(docs, labels_df, neighbours=3, **rules)

    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    idf = [1 + math.log(151 / (1 + doc_freqs[word])) for word in words]
    matrix = np.array(
        [[tf[word] and 1 + math.log(tf[word]) for word in words] for tf in term_freqs]
    )
    matrix *= idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    for doc_id, row in collect_by_id(scored).items():
        similarities = matrix[:100] @ matrix[doc_id]
        nearest = np.argsort(-similarities)[:3]
        expected = [(i, i % 2, pytest.approx(similarities[i])) for i in nearest]
        assert [tuple(neighbour) for neighbour in row.evidence] == expected


def test_example_terms_are_not_collected_or_broadcast(spark, monkeypatch):
    rng = random.Random(3)
    words = generate_vocabulary(600)
    payload_sizes = []
    texts = [" ".join(rng.sample(words, 400)) for _ in range(400)]
    docs = create_documents_df(spark, list(enumerate(texts)))
    to_arrow = type(docs).toArrow
    broadcast = spark.sparkContext.broadcast

    def spy_to_arrow(df):
        table = to_arrow(df)
        payload_sizes.append(table.nbytes)
        return table

    def spy_broadcast(value):
        payload_sizes.append(len(pickle.dumps(value)))
        return broadcast(value)

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    monkeypatch.setattr(spark.sparkContext, "broadcast", spy_broadcast)
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(400)])
    scored = collect_by_id(score_toxicity(docs, labels_df))

    assert 0 < sum(payload_sizes) < sum(map(len, texts)) / 5
    nearest = [tuple(scored[doc_id].evidence[0]) for doc_id in range(400)]
    assert nearest == [
        (doc_id, doc_id % 2, pytest.approx(1, abs=1e-5)) for doc_id in range(400)
    ]


def test_neighbour_ties_are_broken_by_id_across_files(spark):
    rows = [(doc_id, f"same {doc_id}") for doc_id in range(100)]
    labels_df = labels(spark, [(doc_id, doc_id % 2) for doc_id in range(100)])
    scored = collect_by_id(
        score_toxicity(
            create_documents_df(spark, [*rows, (200, "same")]), labels_df, neighbours=95
        )
    )
    assert [neighbour.example_id for neighbour in scored[200].evidence] == list(
        range(95)
    )


def test_scores_are_zero_without_labels(spark):
    scored = score_toxicity(
        create_documents_df(spark, EDGE_CASE_ROWS), labels(spark, [])
    )
    assert {row.score for row in scored.collect()} == {0.0}


@pytest.mark.parametrize("k", [1, 10, 1_000])
def test_block_max_index_matches_brute_force_with_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (700, 40)) * (rng.random((700, 40)) < 0.08) * 1.0
    index = BlockMaxIndex(
        matrix.nonzero()[1],
        matrix[matrix > 0],
        arrays.offsets_of((matrix > 0).sum(axis=1)),
        4,
    )
    for query in matrix[:100]:
        scores = matrix @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        rows, top_scores = index.nearest(query.nonzero()[0], query[query > 0], k)
        assert (rows.tolist(), top_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


@pytest.mark.parametrize("k", [1, 10, 1_000])
def test_scan_index_matches_brute_force_for_common_and_rare_terms(k):
    def to_csr(dense):
        return (
            dense.nonzero()[1],
            dense[dense > 0],
            arrays.offsets_of((dense > 0).sum(axis=1)),
        )

    rng = np.random.default_rng(k)
    term_mask = rng.random((300, 60)) < 0.5 / np.arange(1, 61)
    matrix = rng.integers(1, 4, term_mask.shape) * term_mask / 16
    index = ScanIndex(map(to_csr, np.array_split(matrix, 4)), term_mask.sum(axis=0))
    for query, (rows, top_scores) in zip(
        matrix, index.nearest_each(*to_csr(matrix), k), strict=True
    ):
        scores = matrix @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert (rows.tolist(), top_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )


@pytest.mark.parametrize("k", [1, 15])
def test_scan_index_ranks_scores_indistinguishable_in_float32(k):
    def to_csr(dense):
        return (
            dense.nonzero()[1],
            dense[dense > 0],
            arrays.offsets_of((dense > 0).sum(axis=1)),
        )

    rng = np.random.default_rng(k)
    centroids = rng.integers(2**19, 2**20, (3, 450)) * (
        np.arange(450) % 3 == np.arange(3)[:, None]
    )
    base_vectors = centroids[rng.integers(3, size=900)]
    matrix = (
        base_vectors + (base_vectors > 0) * (rng.random(base_vectors.shape) < 0.01)
    ) / 2**24
    mixed_queries = centroids.sum(axis=0) * (rng.random((100, 450)) < 0.02) / 2**24
    queries = np.vstack([matrix[:400], mixed_queries])
    index = ScanIndex([to_csr(matrix)], (matrix > 0).sum(axis=0))
    for query, (rows, top_scores) in zip(
        queries, index.nearest_each(*to_csr(queries), k), strict=True
    ):
        scores = matrix @ query
        expected = np.argsort(-scores, kind="stable")[
            : min(k, np.count_nonzero(scores))
        ]
        assert (rows.tolist(), top_scores.tolist()) == (
            expected.tolist(),
            scores[expected].tolist(),
        )
