"""Rating aggregations by film, user and genre."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.catalog.metadata import extract_film_genres
from reelforge.catalog.ratings import (
    LIKED_THRESHOLD,
    compute_rating_histogram,
    get_latest_ratings,
)
from reelforge.operators.dedup import get_top_n_per_key
from reelforge.operators.joins import join_spread
from reelforge.operators.pivot import count_by_group, pivot_counts
from reelforge.session import get_task_count_for_rows
from reelforge.sinks.scratch import stage
from reelforge.sinks.targets import folder_target
from reelforge.sources.tables import FILM_METADATA, FILM_RATINGS

# Prior weight of the Bayesian average: each film gets this many extra ratings at the global mean.
PRIOR_RATINGS = 25


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating for each user and film."""
    return get_latest_ratings(FILM_RATINGS.read(spark, data_dir)).drop("ord")


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per film and half-star value, including duplicates."""
    return compute_rating_histogram(FILM_RATINGS.read(spark, data_dir))


def rating_value_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count ratings per film and value, including off-scale values.

    Also writes the pivoted counts to table `rating_counts`, with one column per distinct value.
    """
    ratings = FILM_RATINGS.read(spark, data_dir)
    counts = stage(
        count_by_group(ratings, ["movie_id", "rating"], "user_id", "ratings"), "counts"
    )
    pivoted = pivot_counts(counts, "movie_id", "rating", "ratings", prefix="rating_")
    folder_target(spark, target).replace("rating_counts", pivoted)
    return counts


def film_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rater count and the mean, median and stddev of its current ratings.

    All statistics are derived from the film's counts of the ten rating values, giving an exact
    median without collecting individual ratings.
    """
    film_window = Window.partitionBy("movie_id")
    rating, count = F.col("rating"), F.col("count")
    counts = current_ratings(spark, data_dir).groupBy("movie_id", "rating").count()
    distribution = counts.withColumns(
        {
            "raters": F.sum(count).over(film_window),
            "mean_rating": F.sum(rating * count).over(film_window)
            / F.sum(count).over(film_window),
            "so_far": F.sum(count).over(film_window.orderBy(rating)),
        }
    )
    raters = F.col("raters")
    cumulative_count = F.col("so_far")
    lower_median = F.min(F.when(2 * cumulative_count >= raters, rating))
    upper_median = F.min(F.when(2 * cumulative_count > raters, rating))
    sum_squared_deviations = F.sum(count * (rating - F.col("mean_rating")) ** 2)
    return distribution.groupBy("movie_id", "raters", "mean_rating").agg(
        ((lower_median + upper_median) / 2).alias("median_rating"),
        F.sqrt(F.try_divide(sum_squared_deviations, raters - 1)).alias("stddev_rating"),
        (F.sum(F.when(rating >= LIKED_THRESHOLD, count).otherwise(0)) / raters).alias(
            "liked_share"
        ),
    )


def top_films_per_genre(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top `places` films per genre, ranked by Bayesian average rating.

    Shrinkage towards the global mean keeps a film with a few high ratings from outranking one
    with thousands.
    """
    totals = stage(
        current_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(F.count("*").alias("ratings"), F.sum("rating").alias("stars")),
        "film-totals",
    )
    global_mean = totals.agg(F.sum("stars") / F.sum("ratings")).scalar()
    score = (F.col("stars") + PRIOR_RATINGS * global_mean) / (
        F.col("ratings") + PRIOR_RATINGS
    )
    scored_films = (
        totals.withColumn("score", score)
        .join(
            extract_film_genres(FILM_METADATA.read(spark, data_dir), "title"),
            "movie_id",
        )
        .withColumn("genre", F.explode("genres"))
    )
    top_films = get_top_n_per_key(
        scored_films, ["genre"], [F.desc("score"), "movie_id"], places
    )
    return top_films.select("genre", "place", "movie_id", "title", "ratings", "score")


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, first and last rating times, mean rating and top genre.

    `crowd_mean` averages the same films' all-user means, as a baseline for `mean_rating`.
    """
    ratings = stage(
        current_ratings(spark, data_dir).drop("versions"), "current-ratings"
    )
    film_means = ratings.groupBy("movie_id").agg(F.avg("rating").alias("film_mean"))
    genres = extract_film_genres(FILM_METADATA.read(spark, data_dir))
    films = stage(film_means.join(genres, "movie_id", "left"), "rated-films")
    num_tasks = get_task_count_for_rows(spark, ratings.count())
    enriched = join_spread(
        ratings, films, ["movie_id"], spread_by=["user_id"], tasks=num_tasks
    )

    # Repartition by user first, so each task holds aggregation state for its own users only.
    by_genre = enriched.repartition(num_tasks, "user_id").select(
        "*", F.posexplode_outer("genres").alias("place", "genre")
    )
    # Count each film once in the user's totals, on its first genre row or its null-genre row.
    is_first_genre = F.zeroifnull("place") == 0
    totals = by_genre.groupBy("user_id", "genre").agg(
        F.count("genre").alias("genre_films"),
        F.count_if(is_first_genre).alias("films"),
        F.sum(F.when(is_first_genre, F.col("rating"))).alias("stars"),
        F.sum(F.when(is_first_genre, F.col("film_mean"))).alias("crowd_stars"),
        F.min("rated_epoch").alias("first_epoch"),
        F.max("rated_epoch").alias("last_epoch"),
    )
    return totals.groupBy("user_id").agg(
        F.sum("films").alias("films"),
        (F.sum("stars") / F.sum("films")).alias("mean_rating"),
        (F.sum("crowd_stars") / F.sum("films")).alias("crowd_mean"),
        F.min("first_epoch").alias("first_epoch"),
        F.max("last_epoch").alias("last_epoch"),
        F.min(F.struct(-F.col("genre_films"), "genre"))["genre"].alias("top_genre"),
        F.max("genre_films").alias("top_genre_films"),
    )
