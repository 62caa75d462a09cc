"""Join-based complement naive Bayes (Rennie et al., ICML 2003) over the full vocabulary.

Each label is scored by how unlikely a document is under all other labels combined, which avoids
bias towards labels with the most training text. The model is a table with one row per observed
(word, label) pair, so there is no limit on vocabulary size or the number of labels.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelforge.operators.joins import join_spread
from reelforge.sinks.scratch import stage

# Weights are fixed-point integers in this unit, so results do not depend on summation order.
_WEIGHT_UNIT = 1e-7


def classify(training_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Predict a `label` for each `id` in `documents` (id, words) from `training_df` (label, words).

    Picks the highest-scoring label that shares a word with the document, falling back to the most
    frequent label. Ties go to the smallest label. The label is null if `training_df` is empty.
    """
    weights = _compute_word_weights(training_df)
    label_totals = weights.groupBy("label").agg(F.sum("count").alias("own"))
    smoothed_total = (
        weights.agg(F.sum("count") + F.count_if("is_first")).first()[0] or 0
    )
    cost = F.log(smoothed_total - F.col("own")).alias("cost_per_word")

    tokens = documents.select("id", F.explode("words").alias("word"))
    label_weights = (
        join_spread(tokens, weights, ["word"], spread_by=["id"])
        .groupBy("id", "label")
        .agg(F.sum("weight").alias("weight"), F.count_if("is_first").alias("known"))
        .withColumn("known", F.sum("known").over(Window.partitionBy("id")))
    )
    label_costs = stage(label_totals.select("label", cost), "label-costs")
    scored_df = join_spread(
        stage(label_weights, "label-weights"), label_costs, ["label"], spread_by=["id"]
    )
    score = F.col("weight") * _WEIGHT_UNIT + F.col("known") * F.col("cost_per_word")
    predictions = scored_df.groupBy("id").agg(
        F.min_by("label", F.struct(-score, "label")).alias("label")
    )

    most_frequent_label = (
        training_df.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1)
    )
    label = F.coalesce("label", most_frequent_label.select("label").scalar()).alias(
        "label"
    )
    return documents.select("id").join(predictions, "id", "left").select("id", label)


def _compute_word_weights(training_df: DataFrame) -> DataFrame:
    """Compute the `count` and `weight` of each (`word`, `label`) pair.

    The weight is the log ratio of the word's smoothed count across all labels to that across the
    other labels. `is_first` flags exactly one row per word.
    """
    grouped_tokens = training_df.select(
        "label", F.explode("words").alias("word")
    ).groupBy("word", "label")
    word_window = Window.partitionBy("word")
    smoothed_count = F.sum("count").over(word_window) + 1
    weight = F.log(smoothed_count / (smoothed_count - F.col("count"))) / _WEIGHT_UNIT
    columns = {
        "weight": F.round(weight).cast("bigint"),
        "is_first": F.col("label") == F.min("label").over(word_window),
    }
    return stage(grouped_tokens.count().withColumns(columns), "word-weights")
