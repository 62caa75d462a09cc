"""Baseline rating model: global mean plus film bias plus user bias.

These are the baseline predictors of Koren (KDD 2008), fitted by alternating between film and user
updates. Both sets of biases stay distributed.

Ratings are partitioned by user into blocks once, and user biases are computed within each block.
Each iteration then shuffles one row per film and block, regardless of the film's rating count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.catalog.ratings import HALF_STARS
from reelforge.operators.joins import join_spread
from reelforge.plans.learning.holdout import split_ratings
from reelforge.plans.ratings.summaries import current_ratings
from reelforge.session import cached, get_task_count_for_rows
from reelforge.sinks.scratch import stage

_SWEEPS_PER_STAGE = 5
# Tasks stream ratings and keep only films in memory, so blocks can be larger by this factor.
_BLOCK_SCALE = 12


@dataclass(frozen=True)
class BiasModel:
    """A fitted bias model. `films` and `users` each have an ID, a `ratings` count and a `bias`."""

    mean: float
    films: DataFrame
    users: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add a `predicted` rating to `user_id` and `movie_id` pairs. Unseen IDs get zero bias."""
        film_biases = self.films.selectExpr("movie_id", "bias AS film_bias")
        user_biases = self.users.selectExpr("user_id", "bias AS user_bias")
        joined = pairs
        for biases, join_key, spread_key in (
            (film_biases, "movie_id", "user_id"),
            (user_biases, "user_id", "movie_id"),
        ):
            joined = join_spread(
                joined,
                biases,
                [join_key],
                spread_by=[spread_key],
                how="left",
                keys_like=pairs,
            )
        estimate = self.mean + F.zeroifnull("film_bias") + F.zeroifnull("user_bias")
        clamped = F.least(
            F.greatest(estimate, F.lit(HALF_STARS[0])), F.lit(HALF_STARS[-1])
        )
        return joined.select(*pairs.columns, clamped.alias("predicted"))


def fit_biases(
    ratings: DataFrame, sweeps: int, film_prior: float, user_prior: float
) -> BiasModel:
    """Fit a bias model to stored or staged ratings in `sweeps` iterations.

    Each iteration updates all films, then all users. The priors are pseudo-counts of zero-bias
    ratings, which regularize the biases of IDs with few ratings toward zero.
    """
    ratings = ratings.select("user_id", "movie_id", "rating")
    global_mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    num_blocks = get_task_count_for_rows(
        ratings.sparkSession, ratings.count() // _BLOCK_SCALE
    )
    block_id = F.pmod(F.hash("user_id"), F.lit(num_blocks))
    partitioned = ratings.withColumn("block", block_id).repartitionById(
        num_blocks, "block"
    )
    user_window = Window.partitionBy("block", "user_id")
    film_window = Window.partitionBy("movie_id")
    residual = F.col("rating") - global_mean - F.col("bias")

    def aggregate_residuals(ratings_with_bias: DataFrame, key: str) -> DataFrame:
        return ratings_with_bias.groupBy("block", key).agg(
            F.count("*").alias("ratings"), F.sum(residual).alias("unexplained")
        )

    def with_film_biases(df: DataFrame, totals: DataFrame) -> DataFrame:
        bias = F.sum("unexplained").over(film_window) / (
            film_prior + F.sum("ratings").over(film_window)
        )
        biases = totals.select("block", "movie_id", bias.alias("bias"))
        partitioned_biases = biases.repartitionById(num_blocks, "block").hint(
            "shuffle_hash"
        )
        return df.join(partitioned_biases, ["block", "movie_id"])

    with cached(partitioned.sortWithinPartitions("block", "user_id")) as cached_df:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached_df.count()
        user_bias = F.sum(residual).over(user_window) / (
            user_prior + F.count("*").over(user_window)
        )
        totals = aggregate_residuals(
            cached_df.withColumn("bias", F.lit(0.0)), "movie_id"
        )
        for iteration in range(2, sweeps + 1):
            with_user_biases = with_film_biases(cached_df, totals).withColumn(
                "bias", user_bias
            )
            totals = aggregate_residuals(with_user_biases, "movie_id")
            if iteration % _SWEEPS_PER_STAGE == 0 or iteration == sweeps:
                totals = stage(totals, "film-totals")
        users = aggregate_residuals(with_film_biases(cached_df, totals), "user_id")
        users = stage(_compute_biases(users, "user_id", user_prior), "user-biases")
        return BiasModel(
            global_mean,
            stage(_compute_biases(totals, "movie_id", film_prior), "film-biases"),
            users,
        )


def _compute_biases(totals: DataFrame, key: str, prior: float) -> DataFrame:
    bias = F.sum("unexplained") / (prior + F.sum("ratings"))
    return totals.groupBy(key).agg(
        F.sum("ratings").alias("ratings"), bias.alias("bias")
    )


def rating_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings per film (adjusted for user bias) and user (adjusted for film bias)."""
    ratings = stage(
        current_ratings(spark, data_dir).drop("rated_epoch", "versions"), "ratings"
    )
    model = fit_biases(ratings, sweeps=10, film_prior=10, user_prior=5)
    films = model.films.selectExpr(
        "'film' AS kind", "movie_id AS entity_id", "ratings", "bias"
    )
    users = model.users.selectExpr("'user'", "user_id", "ratings", "bias")
    return (
        films.union(users)
        .withColumn("adjusted_mean", model.mean + F.col("bias"))
        .drop("bias")
    )


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active user's latest rating from all other current ratings."""
    train_df, test_df = split_ratings(current_ratings(spark, data_dir))
    model = fit_biases(train_df, sweeps=2, film_prior=3, user_prior=3)
    return model.predict(test_df.select("user_id", "movie_id", "rating"))
