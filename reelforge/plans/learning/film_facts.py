"""Impute film revenue and genre where they are missing from every source."""

import math
import sys

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import extract_film_genres
from reelforge.functions.text import words
from reelforge.operators.naive_bayes import classify
from reelforge.plans.learning.holdout import TEST_RELEASES_FROM
from reelforge.plans.movies.merging import build_deduplicated_movies
from reelforge.sinks.scratch import stage
from reelforge.sources.tables import FILM_METADATA

REVENUE_FEATURES = ("budget", "vote_count", "popularity", "vote_average", "runtime")
_MAX_FLOAT = sys.float_info.max
# Input range over which exp() is positive and finite.
_LOG_RANGE = math.ceil(math.log(math.ulp(0))), math.floor(math.log(_MAX_FLOAT))


def estimate_missing_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue by linear regression on log-transformed budget and audience features.

    Only films with a release date and a budget are used. Trains on pre-2018 films with known
    revenue and returns the rest, with `subset` 'test' if revenue is known and 'missing' otherwise.
    The label is the log return on budget, so the estimate falls back to the budget when the
    training set is empty. Rows with infinite revenue are excluded from training.
    """
    has_label = F.col("revenue") > 0
    is_recent = F.col("release_date") >= TEST_RELEASES_FROM
    films = stage(
        build_deduplicated_movies(spark, data_dir)
        .filter("release_date IS NOT NULL AND budget > 0")
        .select(
            "kaggle_id",
            _assign_subset(has_label, is_recent),
            "revenue",
            *REVENUE_FEATURES,
        ),
        "budgeted-films",
    )
    features = {}
    for name in REVENUE_FEATURES:
        log_value = F.when(F.col(name).between(0, _MAX_FLOAT), F.log1p(name))
        features[f"log_{name}"] = F.zeroifnull(log_value)
        features[f"lacks_{name}"] = log_value.isNull().cast("double")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    features_df = assembler.transform(films.withColumns(features))

    train_df = features_df.filter(
        (F.col("subset") == "training") & (F.col("revenue") <= _MAX_FLOAT)
    )
    train_df = train_df.withColumn("label", F.log("revenue") - F.col("log_budget"))
    inference_df = features_df.filter("subset != 'training'")
    if train_df.isEmpty():
        predictions = inference_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(regParam=0.01).fit(train_df).transform(inference_df)
        )
    estimate = _clamped_exp(F.col("log_budget") + F.col("prediction"))
    return predictions.select(
        "kaggle_id", "subset", "revenue", estimate.alias("estimated_revenue")
    )


def _clamped_exp(log_value: Column) -> Column:
    lower_bound, upper_bound = map(F.lit, _LOG_RANGE)
    return F.exp(F.least(F.greatest(log_value, lower_bound), upper_bound))


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a film's first-listed genre using naive Bayes on all the words of its overview.

    Trains on undated and pre-2018 films with a known genre and returns the rest, with `subset`
    'test' if the genre is known and 'missing' otherwise. `predicted_genre` is null when the
    training set is empty.
    """
    has_label = F.col("genre").isNotNull()
    is_recent = F.col("release_date") >= TEST_RELEASES_FROM
    films = stage(
        extract_film_genres(
            FILM_METADATA.read(spark, data_dir), "overview", "release_date"
        )
        .filter(F.trim("overview") != "")
        .withColumns({"genre": F.get("genres", 0), "words": words(F.col("overview"))})
        .select(
            F.col("movie_id").alias("id"),
            _assign_subset(has_label, is_recent),
            "genre",
            "words",
        ),
        "described-films",
    )
    train_df = films.filter("subset = 'training'")
    inference_df = films.filter("subset != 'training'")
    predictions = classify(train_df.selectExpr("genre AS label", "words"), inference_df)
    return inference_df.drop("words").join(
        predictions.toDF("id", "predicted_genre"), "id"
    )


def _assign_subset(has_label: Column, is_recent: Column) -> Column:
    labeled_subset = F.when(is_recent, "test").otherwise("training")
    return F.when(has_label, labeled_subset).otherwise("missing").alias("subset")
