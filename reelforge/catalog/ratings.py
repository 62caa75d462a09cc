"""Validate and deduplicate ratings, and compute per-film rating histograms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.dates import epoch_to_timestamp
from reelforge.operators.ordering import with_position

HALF_STARS = tuple(half_stars / 2 for half_stars in range(1, 11))
LIKED_THRESHOLD = 4.0

# Maps each histogram column, rating_0_5 to rating_5_0, to the rating value it counts.
HISTOGRAM_COLUMNS = {f"rating_{stars}".replace(".", "_"): stars for stars in HALF_STARS}


def is_valid_rating_value() -> Column:
    """Check whether `rating` is between 0.5 and 5 in half-star increments."""
    return F.expr(f"rating IN {HALF_STARS}")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a valid rating and non-null `user_id`, `movie_id` and `rated_epoch`."""
    return ratings.filter(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("rated_epoch").isNotNull()
        & is_valid_rating_value()
    )


def get_latest_ratings(ratings: DataFrame, arrival_col: str = "ord") -> DataFrame:
    """Return the latest valid rating per user and film, with the number of `versions`.

    Ties on `rated_epoch` are broken by the highest value of `arrival_col`.
    """
    latest = F.max(F.struct("rated_epoch", arrival_col, "rating")).alias("latest")
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "movie_id")
        .agg(latest, F.count("*").alias("versions"))
        .select(
            "user_id",
            "movie_id",
            "latest.rating",
            "latest.rated_epoch",
            f"latest.{arrival_col}",
            "versions",
        )
    )


def build_histogram_aggregates() -> list[Column]:
    """Build the aggregates for `HISTOGRAM_COLUMNS`. Ratings with a null `user_id` are ignored."""
    return [
        F.expr(f"count(IF(rating = {stars}, user_id, NULL)) AS {name}")
        for name, stars in HISTOGRAM_COLUMNS.items()
    ]


def compute_rating_histogram(ratings: DataFrame) -> DataFrame:
    """Count ratings at each half-star value per `movie_id`. Also supports streaming input."""
    non_null_ratings = ratings.filter(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull()
    )
    return non_null_ratings.groupBy("movie_id").agg(*build_histogram_aggregates())


def with_rated_at(ratings: DataFrame) -> DataFrame:
    """Replace `rated_epoch` with `rated_at`, a TIMESTAMP_NTZ in UTC."""
    rated_at = epoch_to_timestamp(F.col("rated_epoch"))
    return ratings.withColumn("rated_at", rated_at).drop("rated_epoch")


def build_ratings_table(ratings: DataFrame) -> DataFrame:
    """Build the warehouse table of all ratings, with a timestamp and an `index` in file order."""
    indexed = with_position(ratings, ["ord"], "index")
    return with_rated_at(indexed).select(
        "index", "user_id", "movie_id", "rating", "rated_at"
    )
