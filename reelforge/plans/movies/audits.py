"""Data quality audits for the merge: dropped, duplicated and mismatched rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.metadata import cast_metadata
from reelforge.catalog.movies import (
    ZERO_FALLBACK_COLUMNS,
    join_sources,
    build_movies_table,
)
from reelforge.catalog.pages import filter_film_pages, page_column, verdict
from reelforge.functions.columns import fill_zero
from reelforge.functions.identifiers import full_title_id, title_id
from reelforge.operators.joins import join_spread
from reelforge.operators.pivot import build_aggregate_report, unpivot_totals
from reelforge.operators.profiling import (
    count_distinct_values,
    count_values,
    with_frequency_rank,
)
from reelforge.plans.movies.merging import read_cleaned_sources
from reelforge.sinks.scratch import stage
from reelforge.sources.page_files import read_scraped_pages
from reelforge.sources.tables import FILM_METADATA, FILM_RATINGS

# Maximum absolute difference for two numbers to be considered equal.
TOLERANCE = 0.01
# Release dates further apart than this suggest that a page links to the wrong film.
SUSPECT_GAP_DAYS = 730


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct values in each movie column and flag constant columns."""
    return count_distinct_values(
        build_movies_table(*read_cleaned_sources(spark, data_dir), "video")
    )


def movie_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked value counts, including nulls, for string, array and boolean movie columns."""
    movies = build_movies_table(*read_cleaned_sources(spark, data_dir), "video")
    categorical_types = ("string", "array<string>", "boolean")
    columns = [name for name, dtype in movies.dtypes if dtype in categorical_types]
    return with_frequency_rank(count_values(movies, columns))


def source_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches, conflicts, missing values and fallbacks for each field both sources share."""
    metrics_by_field = {
        field: _compare_numbers(F.col(metadata), F.col(page))
        for field, (metadata, page) in ZERO_FALLBACK_COLUMNS.items()
    }
    for field in ("release_date", "title"):
        metadata, page = F.col(f"{field}_metadata"), F.col(f"{field}_page")
        metrics_by_field[field] = _compare_values(
            metadata, page, metadata == page, F.lit(False)
        )
    return build_aggregate_report(
        join_sources(*read_cleaned_sources(spark, data_dir)), "field", metrics_by_field
    )


def _compare_numbers(metadata: Column, page: Column) -> dict[str, Column]:
    nonzero_metadata = F.when(metadata != 0, metadata)
    nonzero_page = F.when(page != 0, page)
    is_match = F.abs(nonzero_metadata - nonzero_page) <= TOLERANCE
    return _compare_values(nonzero_metadata, nonzero_page, is_match, metadata == 0)


def _compare_values(
    metadata: Column, page: Column, is_match: Column, use_fallback: Column
) -> dict[str, Column]:
    """Build aggregates comparing two nullable columns; `is_match` is null if either is null."""
    return {
        "agree": F.count_if(is_match),
        "disagree": F.count_if(~is_match),
        "metadata_only": F.count_if(metadata.isNotNull() & page.isNull()),
        "page_only": F.count_if(metadata.isNull() & page.isNotNull()),
        "neither": F.count_if(metadata.isNull() & page.isNull()),
        "filled": F.count_if(use_fallback & page.isNotNull()),
    }


def movie_figure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lineage of each movie's runtime, budget and revenue.

    `source` is 'metadata', 'page', or 'none' for a null value. A null `value` with a non-null
    `page_value` means the fallback was skipped because the metadata value was null rather than 0.
    """

    def build_lineage_struct(field: str) -> Column:
        metadata, page = (
            F.col(name).cast("double") for name in ZERO_FALLBACK_COLUMNS[field]
        )
        value = fill_zero(metadata, page)
        source = (
            F.when(value.isNull(), "none")
            .when(metadata == 0, "page")
            .otherwise("metadata")
        )
        return F.struct(
            F.lit(field).alias("field"),
            metadata.alias("metadata_value"),
            page.alias("page_value"),
            value.alias("value"),
            source.alias("source"),
        )

    return join_sources(*read_cleaned_sources(spark, data_dir)).select(
        F.col("ord_metadata").alias("metadata_ord"),
        F.col("ord_page").alias("page_ord"),
        "imdb_id",
        F.inline(F.array(*map(build_lineage_struct, ZERO_FALLBACK_COLUMNS))),
    )


def suspect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find joined rows whose release dates differ by over two years, suggesting a wrong link."""
    pairs = join_sources(*read_cleaned_sources(spark, data_dir)).selectExpr(
        "ord_page AS page_ord",
        "ord_metadata AS metadata_ord",
        "imdb_id",
        "title_page AS page_title",
        "title_metadata AS metadata_title",
        "release_date_page AS page_date",
        "release_date_metadata AS metadata_date",
        "CAST(datediff(release_date_page, release_date_metadata) AS bigint) AS gap_days",
    )
    return pairs.filter(F.abs("gap_days") > SUSPECT_GAP_DAYS)


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each IMDb ID in either source matches once, is unmatched or fans out."""
    pages, metadata = (
        source.filter(F.col("imdb_id").isNotNull())
        for source in read_cleaned_sources(spark, data_dir)
    )
    metadata_counts = metadata.groupBy("imdb_id").agg(
        F.count("*").alias("metadata_rows"), F.count_distinct("id").alias("film_ids")
    )
    status = (
        F.when(F.col("page_ord").isNull(), "metadata_only")
        .when(F.col("metadata_rows") == 0, "page_only")
        .when(F.col("metadata_rows") == 1, "matched")
        .otherwise("multiplied")
    )
    return (
        pages.selectExpr("imdb_id", "ord AS page_ord")
        .join(metadata_counts, "imdb_id", "full")
        .fillna(0, ["metadata_rows", "film_ids"])
        .withColumn("status", status)
    )


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct films whose IMDb IDs collide when truncated to seven digits.

    `survives` marks the one film in each group that deduplication keeps.
    """
    full_ids = stage(
        filter_film_pages(read_scraped_pages(spark, data_dir))
        .groupBy(full_title_id(page_column("imdb_link")).alias("full_id"))
        .agg(F.count("*").alias("records"), F.min("ord").alias("first_ord"))
        .withColumn("imdb_id", title_id(F.col("full_id"))),
        "full-ids",
    )
    collisions = (
        full_ids.groupBy("imdb_id")
        .agg(F.count("*").alias("films"), F.min("first_ord").alias("kept_ord"))
        .filter(F.col("films") > 1)
    )
    return join_spread(
        full_ids, collisions, ["imdb_id"], spread_by=["full_id"]
    ).selectExpr(
        "imdb_id", "full_id", "records", "first_ord", "first_ord = kept_ord AS survives"
    )


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rated films missing from the movies table, with a reason and rating and rater counts."""
    pages, metadata = read_cleaned_sources(spark, data_dir)
    page_imdb_ids = pages.selectExpr("imdb_id", "true AS has_page")
    match_counts = (
        join_spread(metadata, page_imdb_ids, ["imdb_id"], spread_by=["ord"], how="left")
        .groupBy(F.col("id").alias("movie_id"))
        .agg(F.count("has_page").alias("movies"))
    )
    rated_films = (
        FILM_RATINGS.read(spark, data_dir)
        .filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count("*").alias("ratings"), F.count_distinct("user_id").alias("raters"))
    )
    movie_count = F.col("movies")
    reason = F.when(movie_count.isNull(), "no_metadata").when(
        movie_count == 0, "no_page"
    )
    return (
        rated_films.join(match_counts, "movie_id", "left")
        .select("movie_id", reason.alias("reason"), "ratings", "raters")
        .filter(F.col("reason").isNotNull())
    )


def load_row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining from each source at every pipeline stage."""
    page_counts = stage(
        read_scraped_pages(spark, data_dir)
        .groupBy(verdict().alias("verdict"), page_column("imdb_id").alias("imdb_id"))
        .agg(F.count("*").alias("pages")),
        "page-counts",
    )
    raw_metadata = FILM_METADATA.read(spark, data_dir)
    metadata = cast_metadata(raw_metadata)
    page_imdb_ids = page_counts.filter(F.col("verdict") == "film").select("imdb_id")
    movies = join_spread(metadata, page_imdb_ids, ["imdb_id"], spread_by=["ord"])
    ratings = FILM_RATINGS.read(spark, data_dir)
    counts_by_film = (
        movies.selectExpr("id AS movie_id", "1 AS movies", "0 AS ratings")
        .union(ratings.selectExpr("movie_id", "0", "1"))
        .groupBy("movie_id")
        .agg(F.sum("movies").alias("movies"), F.sum("ratings").alias("ratings"))
    )
    totals = [
        page_counts.selectExpr(
            "sum(pages) AS pages_read",
            "sum(pages) FILTER (WHERE verdict IN ('film', 'series')) AS pages_directed_and_linked",
            "sum(pages) FILTER (WHERE verdict = 'film') AS pages_films",
            "count_if(verdict = 'film') AS pages_kept",
        ),
        raw_metadata.selectExpr("count(*) AS metadata_read"),
        metadata.selectExpr("count(*) AS metadata_kept"),
        counts_by_film.selectExpr(
            "sum(movies) AS movies",
            "sum(ratings) AS ratings_read",
            "sum(ratings) FILTER (WHERE movies > 0 AND movie_id IS NOT NULL) AS ratings_of_movies",
        ),
    ]
    return unpivot_totals(totals, "stage", "row_count")
