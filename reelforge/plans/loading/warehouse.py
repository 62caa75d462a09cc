"""Load the warehouse from sources that are already split into records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import build_conversion_report, cast_metadata
from reelforge.catalog.movies import (
    MOVIE_COLUMNS,
    attach_counts,
    build_movies_table,
    with_histogram,
)
from reelforge.catalog.pages import clean_pages
from reelforge.catalog.ratings import HISTOGRAM_COLUMNS, build_ratings_table
from reelforge.operators.ordering import get_top_k_rows, with_position
from reelforge.operators.profiling import count_distinct_values, count_table_rows
from reelforge.session import run_concurrently
from reelforge.sinks.reports import build_counts_table, log, report_conversions
from reelforge.sinks.scratch import stage
from reelforge.sinks.targets import BATCH_ROWS, Target, resolve_target
from reelforge.sources.page_files import parse_pages
from reelforge.sources.tables import FILM_METADATA, FILM_RATINGS, WIKI_RECORDS

TRIAL_RATINGS_LIMIT = 10_000
_FILE_ORDER = ("ord_page", "ord_metadata")


@dataclass(frozen=True)
class Warehouse:
    """The result of a load: both tables read back from the target, plus load metrics.

    `merged` holds the movies with their `video` flag, which the stored table omits.
    """

    movies: DataFrame
    ratings: DataFrame
    merged: DataFrame
    rows_read: dict[str, int]
    failed_conversions: dict[str, int]

    def movies_with_ratings(self) -> DataFrame:
        """Return the stored movies, each with a histogram of its stored ratings."""
        return with_histogram(self.movies, self.ratings, "index")

    def constant_columns(self) -> DataFrame:
        """Return the `column_name` of each merged column with a single distinct value."""
        return (
            count_distinct_values(self.merged)
            .filter("is_constant")
            .select("column_name")
        )


def load(
    pages: DataFrame,
    metadata: DataFrame,
    ratings: DataFrame,
    target: Target,
    ratings_limit: int | None = None,
) -> Warehouse:
    """Clean and merge page records and raw metadata, then overwrite `movies` and `ratings`.

    Each input has a unique `ord` that sorts in file order. Pages have either raw JSON in
    `page_json` or a parsed `record`. If `ratings_limit` is set, only the first that many ratings
    are loaded. Conversion failures do not abort the load. Their counts are written to the target's
    `failed_conversions` table, and source row counts to `rows_read`.

    Movies are computed before either table is written, and both tables are fully overwritten,
    so an interrupted load is safe to rerun.
    """
    if ratings_limit is not None:
        ratings = stage(get_top_k_rows(ratings, "ord", ratings_limit), "first-ratings")
    spark = ratings.sparkSession
    merged, rows_read, failed_conversions = run_concurrently(
        spark,
        lambda: stage(_merge_sources(pages, metadata), "movies"),
        lambda: count_table_rows(
            {"pages": pages, "metadata": metadata, "ratings": ratings}
        ),
        lambda: report_conversions(build_conversion_report(metadata)),
    )
    log.info("Rows read: %s", rows_read)
    failure_counts = build_counts_table(
        spark, failed_conversions, "column_name", "failed"
    )
    movies, ratings, *_ = run_concurrently(
        spark,
        lambda: target.replace("movies", _with_index(merged)),
        lambda: target.replace("ratings", build_ratings_table(ratings), BATCH_ROWS),
        lambda: target.replace(
            "rows_read", build_counts_table(spark, rows_read, "source", "row_count")
        ),
        lambda: target.replace("failed_conversions", failure_counts),
    )
    return Warehouse(
        movies, ratings, merged.drop(*_FILE_ORDER), rows_read, failed_conversions
    )


def _merge_sources(pages: DataFrame, metadata: DataFrame) -> DataFrame:
    records = parse_pages(pages) if "page_json" in pages.columns else pages
    return build_movies_table(
        clean_pages(records), cast_metadata(metadata), "video", *_FILE_ORDER
    )


def _with_index(merged: DataFrame) -> DataFrame:
    return with_position(merged, _FILE_ORDER, "index").selectExpr(
        "index", *MOVIE_COLUMNS
    )


def load_tables(
    spark: SparkSession,
    pages_path: str,
    metadata_path: str,
    ratings_path: str,
    target: Target | str | None,
    ratings_limit: int | None = None,
) -> Warehouse:
    """Run `load` from three Parquet tables into a directory or a database.

    Fails fast with `SourceError` or `TargetError` if any source or the target is unusable.
    """
    pages = WIKI_RECORDS.read_path(spark, pages_path)
    metadata = FILM_METADATA.read_path(spark, metadata_path)
    ratings = FILM_RATINGS.read_path(spark, ratings_path)
    return load(pages, metadata, ratings, resolve_target(spark, target), ratings_limit)


def load_film_warehouse(
    spark: SparkSession, data_dir: str, target: Target | str | None = None
) -> DataFrame:
    """Run the full load and return each stored movie with its `stored_ratings` count."""
    warehouse = load_tables(spark, *_get_source_paths(data_dir), target)
    rating_counts = warehouse.ratings.groupBy("movie_id").agg(
        F.count("*").alias("stored_ratings")
    )
    return attach_counts(warehouse.movies, rating_counts, "index")


def trial_load_first_ratings(
    spark: SparkSession,
    data_dir: str,
    target: Target | str | None = None,
    ratings_limit: int = TRIAL_RATINGS_LIMIT,
) -> DataFrame:
    """Smoke-test the full load with all films but only the first `ratings_limit` ratings.

    Writes the names of single-valued merged columns to the `constant_columns` table, and returns
    each movie's rating histogram.
    """
    sink = resolve_target(spark, target)
    warehouse = load_tables(spark, *_get_source_paths(data_dir), sink, ratings_limit)
    sink.replace("constant_columns", warehouse.constant_columns())
    histograms = warehouse.movies_with_ratings()
    return histograms.select("imdb_id", "kaggle_id", "title", *HISTOGRAM_COLUMNS)


def load_ratings_table(
    spark: SparkSession,
    data_dir: str,
    target: Target | str | None = None,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Overwrite only the `ratings` table, in batches, and return it read back from the target."""
    ratings = FILM_RATINGS.read(spark, data_dir)
    return resolve_target(spark, target).replace(
        "ratings", build_ratings_table(ratings), batch_rows
    )


def _get_source_paths(data_dir: str) -> list[str]:
    return [
        table.path_in(data_dir) for table in (WIKI_RECORDS, FILM_METADATA, FILM_RATINGS)
    ]
