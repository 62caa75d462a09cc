"""The language model has exact token counts, is normalised, and learns word order."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelforge.llm import vocabulary as token_classes
from reelforge.llm.language_model import score_texts
from reelforge.llm.log_bilinear import END_CLASS, LogBilinear, NormalisedModel
from reelforge.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_overlapping_documents,
    texts_by_id,
    generate_vocabulary,
    split_words,
)


def tokenize_text(text):
    return [*split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text)), None]


def make_random_model():
    rng = np.random.default_rng(0)
    untrained = LogBilinear.untrained(rng.dirichlet(np.ones(7)), dimensions=3)
    return LogBilinear(
        rng.normal(size=len(untrained.parameters)), untrained.noise_counts, 3
    )


def test_counts_are_exact_whether_broadcast_or_joined(spark, as_if_large):
    rows = generate_overlapping_documents(0, 40, generate_vocabulary(2_000))
    tokens = {doc_id: tokenize_text(text) for doc_id, text in texts_by_id(rows).items()}
    counts = Counter(
        token for doc_id in tokens if doc_id % 3 for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    docs = create_documents_df(spark, rows)
    train_filter = F.col("doc_id") % 3 != 0
    joined = collect_by_id(
        score_texts(docs, train_filter, n_classes=32, broadcast_words=40)
    )
    broadcast = collect_by_id(score_texts(docs, train_filter, n_classes=32))
    assert joined.keys() == tokens.keys()
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        assert joined[doc_id][1:5] == (
            len(doc_tokens),
            n_known,
            counts.total(),
            pytest.approx(base_score),
        )
        assert tuple(broadcast[doc_id]) == pytest.approx(tuple(joined[doc_id]))
        assert -math.inf < joined[doc_id].score < 0


def test_learns_word_order_with_multiple_trainers(spark):
    rng = random.Random(0)
    words = generate_vocabulary(40)
    walks = [
        np.cumsum(rng.choices([1, 2], k=100)) + rng.randrange(40) for _ in range(900)
    ]
    texts = [[words[step % 40] for step in walk] for walk in walks]
    texts[0] = rng.sample(texts[1], 100)
    docs = create_documents_df(
        spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    )
    scored = collect_by_id(
        score_texts(docs, F.col("doc_id") > 1, tokens_per_trainer=10_000)
    )
    shuffled, ordered = scored[0], scored[1]
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert shuffled.score < shuffled.base_score < 2 * ordered.score


def test_outperforms_unigram_baseline_on_held_out_texts(spark, data_root):
    held_out = language_model_scores(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    gain = F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    assert held_out.agg(gain).first()[0] > 0.1


def test_all_tokens_are_unknown_without_training_data(spark):
    scored = score_texts(
        create_documents_df(spark, EDGE_CASE_ROWS), F.lit(False)
    ).collect()
    assert {(row.n_known, row.train_tokens, row.base_score) for row in scored} == {
        (0, 0, 0.0)
    }
    assert all(-math.inf < row.score < 0 for row in scored)


def test_class_mass_equals_smoothed_counts_of_known_and_unknown_words(spark):
    docs = create_documents_df(
        spark,
        list(
            texts_by_id(
                generate_overlapping_documents(1, 10, generate_vocabulary(300))
            ).items()
        ),
    )
    vocab = token_classes.build_vocabulary(
        token_classes.count_words(docs), 5, 16, max_words=10_000
    )
    classes, counts = vocab.look_up(vocab.words)
    reserved_mass = [5.5] + [0] * 7 + [0.5] * 8
    assert np.bincount(classes, counts + 0.5) + reserved_mass == pytest.approx(
        vocab.masses
    )


def test_conditional_probabilities_sum_to_one():
    normalised = NormalisedModel(make_random_model())
    for history in ([], [3], [2, 6], [5, 5]):
        sequences = [
            np.array([*history, next_class, END_CLASS]) for next_class in range(7)
        ]
        log_probs = [
            normalised.log_probabilities(sequence)[len(history)]
            for sequence in sequences
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_nce_gradient_matches_finite_differences():
    model = make_random_model()
    rng = np.random.default_rng(1)
    histories = rng.integers(7, size=(2, 30))
    candidates = rng.integers(7, size=(4, 30))

    def nce_loss(parameters):
        lag1_scores, lag2_scores = LogBilinear(
            parameters, model.noise_counts, 3
        ).score_tables()
        logits = (
            lag1_scores[histories[0], candidates]
            + lag2_scores[histories[1], candidates]
            - math.log(3)
        )
        return (
            np.logaddexp(0, -logits[0]).sum() + np.logaddexp(0, logits[1:]).sum()
        ) / 30

    params = model.parameters
    steps = 1e-6 * np.eye(len(model.parameters))
    numerical_grad = [
        (nce_loss(params + step) - nce_loss(params - step)) / 2e-6 for step in steps
    ]
    assert model.nce_gradient(histories, candidates) == pytest.approx(
        numerical_grad, abs=1e-6
    )
