"""Incremental refresh of the movies table from re-scraped pages and metadata deliveries.

A re-scrape can move a title id to another page, and new metadata can invalidate a match, so movies
cannot be updated in place. Instead, the merge is recomputed for only the affected title ids.
Cleaned copies of both sources are stored alongside the movies table to support this.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog import pages
from reelforge.catalog.metadata import cast_metadata
from reelforge.catalog.movies import MOVIE_COLUMNS, build_movies_table
from reelforge.operators.dedup import keep_last
from reelforge.operators.joins import join_spread
from reelforge.plans.refresh.metadata import read_delivered_films, read_initial_films
from reelforge.session import run_concurrently
from reelforge.sinks.commits import KeyedTable
from reelforge.sinks.scratch import stage
from reelforge.sinks.targets import FolderTarget, folder_target
from reelforge.sources.page_files import read_delivered_pages, read_scraped_pages
from reelforge.sources.tables import EXPORT_ORDER, FILM_METADATA

# The initial table may contain duplicate film ids, so the key includes the metadata row ordinal.
_MOVIE_KEYS = ("kaggle_id", "ord_metadata")


def refresh_movies(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the deliveries to table `current_movies` as inserts, updates and deletes.

    The latest re-scrape of a URL replaces its pages, and the latest export of a film id replaces
    its metadata rows, leaving at most one movie per film id. The sources are committed first, using
    the movies table's commit number, so an interrupted refresh is reprocessed in full.
    """
    sink = folder_target(spark, target)
    typed_pages = _to_typed_pages(read_scraped_pages(spark, data_dir))
    scraped = KeyedTable.started(
        sink.table_path("scraped_pages"), typed_pages, ["ord"]
    ).read()
    initial = _merge_sources(
        scraped, cast_metadata(FILM_METADATA.read(spark, data_dir))
    )
    movies = KeyedTable.started(sink.table_path("current_movies"), initial, _MOVIE_KEYS)
    commit = movies.next_commit()
    existing = movies.read()

    (rescraped, page_title_ids), (catalogue, film_title_ids) = run_concurrently(
        spark,
        lambda: _upsert_rescraped_pages(sink, data_dir, scraped, commit),
        lambda: _upsert_movie_metadata(sink, data_dir, existing, commit),
    )
    affected_ids = stage(
        page_title_ids.union(film_title_ids).distinct(), "touched-titles"
    )

    refreshed = _merge_sources(
        _get_current_pages(scraped, rescraped, affected_ids),
        _filter_by_keys(catalogue, affected_ids, "id"),
    )
    movies.exchange(
        _filter_by_keys(existing, affected_ids, *_MOVIE_KEYS), refreshed, commit
    )
    return movies.read().selectExpr(*MOVIE_COLUMNS)


def _upsert_rescraped_pages(
    sink: FolderTarget, data_dir: str, scraped: DataFrame, commit: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert `rescraped_pages`; return its rows and the delivered URLs' old and new title ids."""
    latest_pages = pages.get_latest_pages(read_delivered_pages(sink.spark, data_dir))
    delivered = stage(_to_typed_pages(latest_pages), "delivered-pages")
    table = KeyedTable(
        sink.spark, sink.table_path("rescraped_pages"), delivered.schema, ["url"]
    )
    table.merge(delivered, partial(keep_last, keys=["url"], order=EXPORT_ORDER), commit)
    replaced = [
        _filter_by_keys(scraped, delivered.select("url"), "ord"),
        table.matching(delivered, ["url"], before=commit),
    ]
    return table.read(), _union_title_ids(delivered, *replaced)


def _upsert_movie_metadata(
    sink: FolderTarget, data_dir: str, movies: DataFrame, commit: int
) -> tuple[DataFrame, DataFrame]:
    """Upsert `movie_metadata`; return its rows and the title ids of potentially affected movies."""
    delivered = stage(read_delivered_films(sink.spark, data_dir), "delivered-films")
    initial = read_initial_films(sink.spark, data_dir)
    table = KeyedTable.started(
        sink.table_path("movie_metadata"), initial, ["id"], delivered
    )
    table.merge(delivered, partial(keep_last, keys=["id"], order=EXPORT_ORDER), commit)
    stale_movies = [
        _filter_by_keys(movies, delivered.selectExpr("id AS kaggle_id"), "ord_metadata")
    ]
    if commit == 1:
        # The first refresh also removes movies built from metadata with duplicate or null ids.
        retained_ordinals = table.read(before=commit).selectExpr("ord AS ord_metadata")
        stale_movies.append(movies.join(retained_ordinals, "ord_metadata", "left_anti"))
    return table.read(), _union_title_ids(delivered, *stale_movies)


def _get_current_pages(
    scraped: DataFrame, rescraped: DataFrame, title_ids: DataFrame
) -> DataFrame:
    """Return the current pages for `title_ids`.

    A re-scraped page inherits its URL's first position in the original scrape; new URLs sort last.
    """
    unchanged = join_spread(
        _filter_by_keys(scraped, title_ids, "ord"),
        rescraped.select("url"),
        ["url"],
        spread_by=["ord"],
        how="left_anti",
        keys_like=scraped,
    )
    first_ordinals = scraped.groupBy("url").agg(F.min("ord").alias("ord"))
    updated = _filter_by_keys(rescraped, title_ids, "url").join(
        first_ordinals, "url", "left"
    )
    combined = unchanged.unionByName(updated, allowMissingColumns=True)
    sort_key = F.struct(
        F.col("ord").isNull().alias("is_new"), "ord", "file_no", "position"
    )
    return combined.withColumn("ord", sort_key).drop(*EXPORT_ORDER)


def _to_typed_pages(records: DataFrame) -> DataFrame:
    """Parse pages into typed columns, keeping non-film pages as they take part in upserts by URL."""
    typed = pages.with_page_columns(records).withColumn(
        "is_film", pages.verdict() == "film"
    )
    return typed.drop("record")


def _merge_sources(typed_pages: DataFrame, metadata: DataFrame) -> DataFrame:
    film_pages = pages.deduplicate_by_imdb_id(typed_pages.filter("is_film"))
    return build_movies_table(film_pages, metadata, "ord_metadata")


def _filter_by_keys(df: DataFrame, keys: DataFrame, *row_id_cols: str) -> DataFrame:
    """Left semi join `df` to `keys`, using all columns of `keys` as the join key."""
    return join_spread(df, keys, keys.columns, spread_by=row_id_cols, how="left_semi")


def _union_title_ids(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, [df.select("imdb_id") for df in dfs])
