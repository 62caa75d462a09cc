"""Score texts with a log-bilinear language model trained on the corpus itself.

The network predicts a token's class (see `vocabulary`), and the class probability is scaled by the
token's smoothed frequency within that class. This keeps probabilities normalized over a vocabulary
of any size. Training uses noise-contrastive estimation for a single epoch, split into a few phases:
tasks train on equal-sized shards, and their weights are averaged after each phase.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm import arrays, tasks, vocabulary
from reelforge.llm.corpus import select_texts
from reelforge.llm.log_bilinear import END_CLASS, LogBilinear, NormalisedModel
from reelforge.llm.vocabulary import PSEUDO_COUNT
from reelforge.operators.joins import join_spread

# Learning rate for each phase, and the number of minibatches per task.
_LEARNING_RATES = (0.1, 0.04, 0.02)
_TRAINING_STEPS = 40


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    *,
    n_classes: int = 1_024,
    dimensions: int = 24,
    tokens_per_trainer: int = 3_000_000,
    broadcast_words: int = 400_000,
) -> DataFrame:
    """Train on documents whose `doc_id` satisfies `learn_from`, then score all documents.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities of the text: `base_score` from smoothed unigram counts and `score` from the model.
    Up to `broadcast_words` counts are broadcast and the rest joined; this does not affect results.

    A null or empty text is scored as a single end token. With no training texts, all tokens are
    unknown. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    sc = docs.sparkSession.sparkContext
    texts_df = select_texts(docs)
    train_df = texts_df.filter(learn_from)
    word_counts_df = vocabulary.count_words(train_df)
    vocab = vocabulary.build_vocabulary(
        word_counts_df, train_df.count(), n_classes, broadcast_words
    )
    encoded_df = tasks.map_batches(
        texts_df,
        partial(_encode, shared=sc.broadcast(vocab)),
        "doc_id long, classes binary, n_known long, gain double, rare array<string>",
        batch_bytes=vocabulary.BATCH_BYTES,
    )
    encoded_df = tasks.store(encoded_df, "token-classes")

    model = LogBilinear.untrained(vocab.masses / vocab.masses.sum(), dimensions)
    n_trainers = tasks.compute_partition_count(
        vocab.n_tokens, tokens_per_trainer * len(_LEARNING_RATES)
    )
    model = train(
        model, encoded_df.filter(learn_from).select("doc_id", "classes"), n_trainers
    )
    scored_df = tasks.map_partitions(
        encoded_df.drop("rare"),
        partial(_score_classes, model=model, masses=vocab.masses),
        "doc_id long, n_tokens long, n_known long, gain double, score double",
    )

    # Both scores initially treat every token as unseen. `gain` corrects for the observed counts.
    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
    unseen_log_prob = math.log10(
        PSEUDO_COUNT / (vocab.n_tokens + PSEUDO_COUNT * (vocab.n_distinct + 1))
    )
    rare_scores_df = _score_rare_words(
        encoded_df, word_counts_df.filter(F.col("count") < vocab.least_count)
    )
    return scored_df.join(rare_scores_df, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocab.n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("n_tokens") * unseen_log_prob + gain).alias("base_score"),
        (F.col("score") + gain).alias("score"),
    )


def train(model: LogBilinear, encoded_docs: DataFrame, n_trainers: int) -> LogBilinear:
    """Train for one epoch on `encoded_docs` (doc_id, classes) with `n_trainers` tasks per phase."""
    for phase, learning_rate in enumerate(_LEARNING_RATES):
        phase_df = encoded_docs.filter(
            F.pmod(F.xxhash64("doc_id"), len(_LEARNING_RATES)) == phase
        )
        shard_models_df = tasks.map_shards(
            phase_df.withColumn("shard", F.pmod(F.hash("doc_id"), n_trainers)),
            n_trainers,
            partial(_train_shard, model=model, rate=learning_rate),
            "tokens long, parameters array<double>",
        )
        weighted_mean = F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")
        params_df = shard_models_df.select(
            "tokens", F.posexplode("parameters").alias("place", "value")
        )
        averaged_params = (
            params_df.groupBy("place")
            .agg(weighted_mean.alias("value"))
            .toArrow()
            .sort_by("place")
        )
        if len(averaged_params):
            model = model.with_parameters(averaged_params["value"].to_numpy())
    return model


def _encode(batch: pa.RecordBatch, shared: Broadcast) -> tasks.Columns:
    vocab, (encoded_words, offsets) = shared.value, vocabulary.dictionary_encode_words(
        batch["text"]
    )
    classes, counts = vocab.look_up(encoded_words.dictionary)
    codes = encoded_words.indices.to_numpy()
    rare_positions = np.flatnonzero((counts == 0)[codes])
    rare_offsets = np.searchsorted(rare_positions, offsets)
    gains = arrays.row_sums(np.log10(1 + counts / PSEUDO_COUNT)[codes], offsets)
    return (
        batch["doc_id"],
        arrays.pack_binary(
            np.insert(classes[codes], offsets[1:], END_CLASS),
            offsets + np.arange(len(offsets)),
        ),
        np.diff(offsets - rare_offsets) + (vocab.n_texts > 0),
        gains + math.log10(1 + vocab.n_texts / PSEUDO_COUNT),
        arrays.pack_lists(
            encoded_words.dictionary.take(codes[rare_positions]), rare_offsets
        ),
    )


def _score_rare_words(encoded_docs: DataFrame, rare_counts: DataFrame) -> DataFrame:
    """Compute each document's token count and score gain for words that were not broadcast."""
    rare_words_df = encoded_docs.select("doc_id", F.explode("rare").alias("word"))
    joined_df = join_spread(rare_words_df, rare_counts, ["word"], spread_by=["doc_id"])
    gain = F.sum(F.log10(1 + F.col("count") / PSEUDO_COUNT))
    return joined_df.groupBy("doc_id").agg(
        F.count("*").alias("n_rare"), gain.alias("rare_gain")
    )


def _train_shard(
    shard: pa.RecordBatch, model: LogBilinear, rate: float
) -> tasks.Columns:
    classes, _ = arrays.unpack_binary(shard.sort_by("doc_id")["classes"], np.uint16)
    trained_model = model.trained(classes, _TRAINING_STEPS, rate, seed=len(classes))
    return [len(classes)], arrays.pack_matrix(trained_model.parameters[None])


def _score_classes(
    batches: Iterator[pa.RecordBatch], model: LogBilinear, masses: np.ndarray
) -> Iterator[tasks.Columns]:
    normalised_model = NormalisedModel(model)
    unseen_log_probs = np.log(PSEUDO_COUNT / masses)
    for batch in tasks.split_batches(batches, "classes"):
        classes, offsets = arrays.unpack_binary(batch["classes"], np.uint16)
        log_probs = (
            normalised_model.log_probabilities(classes) + unseen_log_probs[classes]
        )
        scores = arrays.row_sums(log_probs, offsets) / math.log(10)
        yield batch["doc_id"], np.diff(offsets), batch["n_known"], batch["gain"], scores
