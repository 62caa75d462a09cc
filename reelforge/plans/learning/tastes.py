"""Segment users by the genre distribution of the films they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import extract_film_genres
from reelforge.catalog.ratings import filter_valid_ratings
from reelforge.functions.columns import string_array
from reelforge.operators.joins import join_spread
from reelforge.operators.pivot import collect_pivot_values
from reelforge.plans.learning.holdout import MIN_ACTIVE_USER_RATINGS
from reelforge.session import get_task_count_for_rows
from reelforge.sinks.scratch import stage
from reelforge.sources.tables import FILM_METADATA, FILM_RATINGS


def cluster_rater_tastes(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Segment active users using k-means on the share of their rated films in each genre.

    Films without a genre are excluded from both the shares and the `films` count.
    """
    genres = extract_film_genres(FILM_METADATA.read(spark, data_dir)).filter(
        F.size("genres") > 0
    )
    genre_shares = compute_genre_shares(
        FILM_RATINGS.read(spark, data_dir), stage(genres, "film-genres")
    )
    # K-means initialization depends on row order, so decouple it from upstream partitioning.
    genre_shares = genre_shares.hint("rebalance", "user_id").sortWithinPartitions(
        "user_id"
    )
    segmented = cluster_genre_shares(stage(genre_shares, "genre-mixes"), segments)
    return segmented.select("user_id", "films", "segment")


def compute_genre_shares(ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Return each active `user_id` with a `films` count and `mix`, an array of genre shares."""
    genre_names = string_array(
        collect_pivot_values(genres.select(F.explode("genres").alias("genre")), "genre")
    )
    num_partitions = get_task_count_for_rows(ratings.sparkSession, ratings.count())
    pairs = filter_valid_ratings(ratings).select("user_id", "movie_id")
    distinct_pairs = pairs.repartition(num_partitions, *pairs.columns).distinct()
    # Index 0 counts all films, and index n counts films with the nth genre.
    indices = F.array_append(
        F.transform("genres", lambda genre: F.array_position(genre_names, genre)), 0
    )
    film_indices = genres.select("movie_id", indices.alias("slots"))
    joined = join_spread(
        distinct_pairs,
        film_indices,
        ["movie_id"],
        spread_by=["user_id"],
        keys_like=ratings,
        tasks=num_partitions,
    )
    # Repartition by user first, so each task holds aggregation state for its own users only.
    counts = (
        joined.repartition(num_partitions, "user_id")
        .select("user_id", F.explode("slots").alias("slot"))
        .groupBy("user_id", "slot")
        .count()
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "count"))).alias(
                "counts"
            )
        )
        .withColumn("films", F.col("counts")[0])
        .filter(F.col("films") >= MIN_ACTIVE_USER_RATINGS)
    )
    shares = F.transform(
        genre_names, lambda _, i: F.zeroifnull(F.col("counts")[i + 1]) / F.col("films")
    )
    return counts.select("user_id", "films", shares.alias("mix"))


def cluster_genre_shares(genre_shares: DataFrame, segments: int) -> DataFrame:
    """Add a zero-based `segment` by clustering on `mix`, avoiding empty segments where possible."""
    if genre_shares.isEmpty():
        return genre_shares.withColumn("segment", F.lit(0))
    features_df = genre_shares.withColumn("features", array_to_vector("mix"))
    model = KMeans(
        k=segments, seed=1, maxIter=20, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    segmented = model.transform(features_df).drop("features")
    used_ids = {
        segment_id for segment_id, size in enumerate(model.summary.clusterSizes) if size
    }
    for segment_id in sorted(set(range(segments)) - used_ids):
        segmented = _fill_empty_segment(segmented, segment_id)
    return segmented


def _fill_empty_segment(segmented: DataFrame, segment_id: int) -> DataFrame:
    """Reassign one `mix` value to an empty segment from a segment with several distinct values."""
    bounds = segmented.groupBy("segment").agg(
        F.min("mix").alias("low"), F.max("mix").alias("high")
    )
    shares_to_move = (
        bounds.filter(F.col("low") != F.col("high")).agg(F.max("high")).first()[0]
    )
    if shares_to_move is None:
        return segmented
    new_segment = F.when(F.col("mix") == F.lit(shares_to_move), segment_id).otherwise(
        F.col("segment")
    )
    return segmented.withColumn("segment", new_segment)
