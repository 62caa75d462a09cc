"""Tests for the quality ranker's pairwise training, quantile threshold and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelforge.llm.corpus import read_labels
from reelforge.llm.logistic import minimise_logistic_loss, sigmoid
from reelforge.llm.quality import score_quality
from reelforge.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    labels,
    generate_text,
    texts_by_id,
    generate_vocabulary,
)
from tests.support import create_df


def generate_corrupted_rows(count):
    """Generate synthetic documents whose fraction of noise tokens increases with the ID."""
    rng = random.Random(0)
    words = generate_vocabulary(500)
    return [
        (doc_id, generate_text(rng, 2 * count - doc_id, words) + " #$%" * doc_id)
        for doc_id in range(count)
    ]


def test_accuracy_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.01")
    eval_df = quality_scores(spark, folder).join(
        read_labels(spark, folder, "quality"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("label")).cast("int")
    assert eval_df.filter("held_out").agg(F.avg(is_correct)).first()[0] >= 0.97


def test_ranks_from_preferences_only_and_thresholds_at_quantile(spark):
    rng = random.Random(1)
    pairs = [sorted(rng.sample(range(100), 2)) for _ in range(400)] + [
        (None, 3),
        (5, 777),
    ]
    scored = score_quality(
        create_documents_df(spark, generate_corrupted_rows(100)),
        labels(spark, []),
        preferences=create_df(spark, pairs, "winner long, loser long"),
        reject_share=0.25,
    )
    rows = sorted(scored.collect())
    assert np.corrcoef(range(100), [row.strength for row in rows])[0, 1] < -0.97
    assert sum(row.predicted for row in rows) == pytest.approx(75, abs=1)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)


def test_scores_edge_case_rows_and_ignores_invalid_labels(spark):
    rows = [*generate_corrupted_rows(40), *EDGE_CASE_ROWS]
    clean_labels = [
        (doc_id, int(doc_id < 20)) for doc_id in (*range(10), *range(30, 40))
    ]
    dirty_labels = [
        *clean_labels,
        *clean_labels[:3],
        (None, 0),
        (15, None),
        (16, 0),
        (16, 1),
        (17, 2),
        (777, 0),
    ]
    scored = collect_by_id(
        score_quality(create_documents_df(spark, rows), labels(spark, dirty_labels))
    )
    assert scored == collect_by_id(
        score_quality(create_documents_df(spark, rows, 1), labels(spark, clean_labels))
    )
    assert scored.keys() == texts_by_id(rows).keys()
    assert all(0 <= row.score <= 1 for row in scored.values())
    assert [scored[doc_id].predicted for doc_id, _ in clean_labels] == [
        label for _, label in clean_labels
    ]
    assert scored[-7].score == scored[9_001].score


def test_accepts_all_documents_without_training_pairs(spark):
    scored = score_quality(
        create_documents_df(spark, generate_corrupted_rows(5)),
        labels(spark, [(1, 0), (2, 0)]),
    )
    assert [row.predicted for row in scored.collect()] == [1] * 5


def test_recovers_true_weights_from_sampled_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    differences[rng.random(20_000) > sigmoid(differences @ true_weights)] *= -1
    assert minimise_logistic_loss(differences, 1e-6) == pytest.approx(
        true_weights, abs=0.07
    )
