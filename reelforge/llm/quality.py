"""Rank documents by quality with a Bradley-Terry model and reject the lowest quantile.

A document's strength is a weighted sum of its features. The probability that one document is
preferred to another is the sigmoid of the difference in their strengths, so the weights are fitted
by minimising logistic loss on the feature differences of preference pairs.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm import arrays, tasks
from reelforge.llm.corpus import get_consistent_labels, sample_by_hash, select_texts
from reelforge.llm.logistic import minimise_logistic_loss
from reelforge.llm.quality_features import N_FEATURES, extract_text_features

MAX_PAIRS = 50_000
# L2 regularisation keeps the weight norm below 120, which keeps the strength histogram small.
_L2_PENALTY = 1e-4
_BINS_PER_UNIT = 64


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    preferences: DataFrame | None = None,
    reject_share: float | None = None,
    threshold: float = 0.3,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return each document's `doc_id`, `strength`, `score` (0 to 1) and `predicted` (1 to keep).

    `labels` (doc_id, label) marks high-quality documents 1 and low-quality ones 0. The model is
    fitted on at most `max_pairs` rows of `preferences` (winner, loser), which defaults to pairs of
    a positive and a negative document. The cutoff is the `reject_share` quantile of all document
    strengths, by default the quantile that misclassifies the fewest labelled documents. Scores are
    shifted to equal `threshold` exactly at the cutoff.

    Scores depend only on the text, so identical texts get the same prediction; a null text is
    treated as empty. Null and conflicting labels are ignored, and nothing is rejected if there are
    no pairs. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    schema = "doc_id long, features binary"
    features = tasks.store(
        tasks.map_batches(select_texts(docs), _extract_batch_features, schema),
        "quality-features",
    )
    valid_labels = get_consistent_labels(labels).join(
        features.select("doc_id"), "doc_id", "left_semi"
    )
    valid_labels = tasks.store(valid_labels, "quality-labels")
    if preferences is None:
        preferences = preferences_from_labels(valid_labels, max_pairs)
    weights = fit_bradley_terry(features, preferences, max_pairs)

    compute_strengths = partial(_compute_strengths, weights=weights)
    strengths = tasks.map_batches(
        features, compute_strengths, "doc_id long, strength double", sized_by="features"
    )
    cutoff = _find_quantile_threshold(
        strengths, valid_labels, reject_share if weights.any() else 0.0
    )
    log_odds = F.col("strength") - cutoff + math.log(threshold / (1 - threshold))
    scored = strengths.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Sample up to `max_pairs` random pairs of a `winner` (label 1) and a `loser` (label 0)."""
    samples = (
        sample_by_hash(labels.filter(F.col("label") == label), max_pairs, "doc_id")
        for label in (1, 0)
    )
    positives, negatives = (np.sort(sample.toArrow()["doc_id"]) for sample in samples)
    rng = np.random.default_rng(0)
    n_pairs = min(len(positives) * len(negatives), max_pairs)
    pairs = pa.table(
        {
            "winner": rng.choice(positives, n_pairs),
            "loser": rng.choice(negatives, n_pairs),
        }
    )
    return labels.sparkSession.createDataFrame(pairs)


def fit_bradley_terry(
    features: DataFrame, preferences: DataFrame, max_pairs: int
) -> np.ndarray:
    """Fit weights by regularised maximum likelihood on at most `max_pairs` distinct preferences."""
    distinct_pairs = (
        preferences.selectExpr("bigint(winner)", "bigint(loser)").dropna().distinct()
    )
    pairs = sample_by_hash(distinct_pairs, max_pairs, "winner", "loser").toArrow()
    ids = np.stack([pairs["winner"], pairs["loser"]])
    sampled_ids = features.sparkSession.createDataFrame(
        pa.table({"doc_id": np.unique(ids)})
    )
    sample = (
        features.join(F.broadcast(sampled_ids), "doc_id").toArrow().sort_by("doc_id")
    )

    row_indices = arrays.find_sorted(sample["doc_id"].to_numpy(), ids.ravel()).reshape(
        ids.shape
    )
    winners, losers = row_indices[:, (row_indices >= 0).all(axis=0)]
    matrix = _to_matrix(sample["features"].combine_chunks())
    return minimise_logistic_loss(
        (matrix[winners] - matrix[losers]).astype(np.float64), _L2_PENALTY
    )


def _extract_batch_features(batch: pa.RecordBatch) -> tasks.Columns:
    matrix = extract_text_features(batch["text"]).astype(np.float32)
    return batch["doc_id"], arrays.pack_binary(
        matrix.ravel(), np.arange(len(batch) + 1) * N_FEATURES
    )


def _to_matrix(features: pa.BinaryArray) -> np.ndarray:
    return arrays.unpack_binary(features, np.float32)[0].reshape(-1, N_FEATURES)


def _compute_strengths(batch: pa.RecordBatch, weights: np.ndarray) -> tasks.Columns:
    """Compute strengths row-wise, since a matrix product may round identical rows differently."""
    return batch["doc_id"], (_to_matrix(batch["features"]) * weights).sum(axis=1)


def _find_quantile_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Return the strength cutoff whose rejection rate is closest to `reject_share`."""
    label = F.col("label")
    histogram = (
        strengths.join(labels, "doc_id", "left")
        .groupBy(F.floor(F.col("strength") * _BINS_PER_UNIT).alias("cell"))
        .agg(F.count("*"), F.count_if(label == 1), F.count_if(label == 0))
    )
    bins, *counts = (
        column.to_numpy() for column in histogram.toArrow().sort_by("cell").columns
    )
    if not len(bins):
        return 0.0
    docs_below, positives_below, negatives_below = map(arrays.offsets_of, counts)
    quantiles = docs_below / docs_below[-1]
    gaps = (
        np.r_[bins[0] - _BINS_PER_UNIT, bins + 1],
        np.r_[bins, bins[-1] + _BINS_PER_UNIT],
    )
    if reject_share is None:
        # Choose the quantile with the fewest misclassifications, breaking ties by the widest gap.
        reject_share = quantiles[
            np.lexsort((gaps[0] - gaps[1], positives_below - negatives_below))[0]
        ]
    cutoff_idx = np.abs(quantiles - reject_share).argmin()
    return float(gaps[0][cutoff_idx] + gaps[1][cutoff_idx]) / 2 / _BINS_PER_UNIT
