"""Jobs that build the movies table."""

from pyspark.sql import DataFrame, SparkSession

from reelforge.catalog.metadata import deduplicate_metadata, cast_metadata
from reelforge.catalog.movies import (
    join_sources,
    build_movies_table,
    resolve_movie_columns,
    with_histogram,
)
from reelforge.catalog.pages import clean_pages
from reelforge.sources.page_files import read_scraped_pages
from reelforge.sources.tables import FILM_METADATA, FILM_RATINGS


def read_cleaned_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cleaned pages and typed metadata from `data_dir`."""
    pages = clean_pages(read_scraped_pages(spark, data_dir))
    return pages, cast_metadata(FILM_METADATA.read(spark, data_dir))


def build_deduplicated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the movies table from the first metadata row per film ID to avoid double counting."""
    pages, metadata = read_cleaned_sources(spark, data_dir)
    return build_movies_table(pages, deduplicate_metadata(metadata))


def build_movies(
    spark: SparkSession, data_dir: str, match_nulls: bool = False
) -> DataFrame:
    """Join pages with metadata on IMDb ID to build the 31-column movies table.

    Metadata takes precedence when both have a value, but a runtime, budget or revenue of 0 falls
    back to the page value. Null join keys do not match unless `match_nulls` is set.
    """
    return resolve_movie_columns(
        join_sources(*read_cleaned_sources(spark, data_dir), match_nulls)
    )


def movies_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a half-star rating histogram to each movie, with zero counts for unrated movies."""
    pages, metadata = read_cleaned_sources(spark, data_dir)
    movies = build_movies_table(pages, metadata, "ord_metadata")
    ratings = FILM_RATINGS.read(spark, data_dir)
    return with_histogram(movies, ratings, "ord_metadata", metadata)
