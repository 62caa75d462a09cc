"""Film credits, frequent collaborators and director career statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.credits import extract_credits
from reelforge.catalog.metadata import cast_metadata
from reelforge.catalog.movies import attach_counts
from reelforge.operators.joins import join_spread
from reelforge.operators.overlap import overlapping_pairs
from reelforge.operators.unions import compute_union_sizes
from reelforge.plans.ratings.summaries import current_ratings
from reelforge.sinks.scratch import stage
from reelforge.sources.page_files import read_scraped_pages
from reelforge.sources.tables import FILM_METADATA


def film_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each film's cast and crew credits in billing order. Names are matched exactly."""
    return extract_credits(read_scraped_pages(spark, data_dir))


def frequent_collaborators(
    spark: SparkSession, data_dir: str, min_films: int = 2
) -> DataFrame:
    """Find pairs of people credited together, in any role, on at least `min_films` films."""
    person_films = film_credits(spark, data_dir).selectExpr(
        "person AS member", "imdb_id AS `group`"
    )
    pairs = overlapping_pairs(stage(person_films.distinct(), "credits"), min_films)
    return pairs.toDF("person_a", "person_b", "shared_films", "films_a", "films_b")


def director_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate merged films and latest ratings by director. Co-directors each get full credit."""
    director_credits = extract_credits(
        read_scraped_pages(spark, data_dir), ["director"]
    )
    director_credits = stage(
        director_credits.selectExpr("imdb_id", "person AS director"), "directors"
    )
    metadata = cast_metadata(FILM_METADATA.read(spark, data_dir)).filter(
        "id IS NOT NULL"
    )
    latest_ratings = stage(
        current_ratings(spark, data_dir).drop("rated_epoch", "versions"), "ratings"
    )
    rating_totals = latest_ratings.groupBy("movie_id").agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("stars")
    )
    films = stage(
        join_spread(metadata, director_credits, ["imdb_id"], spread_by=["ord"])
        .groupBy("director", F.col("id").alias("kaggle_id"))
        .agg(
            F.min("release_date").alias("earliest"),
            F.max("release_date").alias("latest"),
        )
        .transform(attach_counts, rating_totals, "director", metadata),
        "directed-films",
    )
    director_stats = films.groupBy("director").agg(
        F.count("*").alias("films"),
        F.min("earliest").alias("first_release"),
        F.max("latest").alias("last_release"),
        F.sum("ratings").alias("ratings"),
        F.sum("stars").alias("stars"),
    )
    rater_counts = compute_union_sizes(
        films.selectExpr(
            "director AS owner", "kaggle_id AS `group`", "ratings AS size"
        ),
        latest_ratings.selectExpr("movie_id AS `group`", "user_id AS member"),
    )
    return (
        director_stats.join(rater_counts.toDF("director", "raters"), "director")
        .withColumn("mean_rating", F.try_divide("stars", "ratings"))
        .drop("stars")
    )
