"""Build the movies table by joining cleaned pages to typed metadata and resolving conflicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.catalog.ratings import HISTOGRAM_COLUMNS, compute_rating_histogram
from reelforge.functions.columns import fill_zero
from reelforge.operators.joins import join_spread, join_with_suffixes

# The columns of the movies table, in order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)

# Metadata takes precedence when both sources have a value. These columns use it even when null.
METADATA_PREFERRED_COLUMNS = ("title", "release_date", "production_companies")

# Columns that fall back to the page value when the metadata value is 0 (unknown).
# Each maps to its (metadata, page) column names after the join.
ZERO_FALLBACK_COLUMNS = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_metadata", "budget_page"),
    "revenue": ("revenue", "box_office"),
}


def join_sources(
    pages: DataFrame, metadata: DataFrame, match_nulls: bool = False
) -> DataFrame:
    """Join typed metadata to cleaned pages on `imdb_id`.

    Overlapping columns, including `ord`, get the suffixes `_metadata` and `_page`. With
    `match_nulls` the join is null-safe: the null-id page matches every null-id metadata row.
    """
    suffixes = ("_metadata", "_page")
    return join_with_suffixes(
        metadata, pages, "imdb_id", suffixes, spread_by=["ord"], match_nulls=match_nulls
    )


def resolve_movie_columns(joined: DataFrame, *extra_columns: str) -> DataFrame:
    """Resolve conflicts between sources and select `MOVIE_COLUMNS`, then `extra_columns`."""
    resolved_columns = {
        "kaggle_id": F.col("id"),
        "wikipedia_url": F.col("url"),
        **{name: F.col(f"{name}_metadata") for name in METADATA_PREFERRED_COLUMNS},
        **{
            name: fill_zero(F.col(metadata_col).cast("double"), F.col(page_col))
            for name, (metadata_col, page_col) in ZERO_FALLBACK_COLUMNS.items()
        },
    }
    return joined.withColumns(resolved_columns).selectExpr(
        *MOVIE_COLUMNS, *extra_columns
    )


def build_movies_table(
    pages: DataFrame, metadata: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build one movie row per metadata row with a matching page. Duplicates are preserved."""
    return resolve_movie_columns(join_sources(pages, metadata), *extra_columns)


def attach_counts(
    movies: DataFrame, counts: DataFrame, row_id: str, metadata: DataFrame | None = None
) -> DataFrame:
    """Left-join `counts` to `movies` on `kaggle_id`, filling missing counts with 0.

    `counts` has one row per `movie_id`, and `row_id` names a unique column of `movies`. If `movies`
    is not materialised yet, pass its source `metadata` to detect skewed join keys there instead.
    """
    counts = counts.withColumnRenamed("movie_id", "kaggle_id")
    join_keys = None if metadata is None else metadata.selectExpr("id AS kaggle_id")
    joined = join_spread(
        movies,
        counts,
        ["kaggle_id"],
        spread_by=[row_id],
        how="left",
        keys_like=join_keys,
    )
    filled = [
        f"coalesce({name}, 0) AS {name}"
        for name in counts.columns
        if name != "kaggle_id"
    ]
    return joined.selectExpr(*movies.columns, *filled)


def with_histogram(
    movies: DataFrame,
    ratings: DataFrame,
    row_id: str,
    metadata: DataFrame | None = None,
) -> DataFrame:
    """Return `MOVIE_COLUMNS` and each movie's rating histogram, aggregated before the join."""
    joined = attach_counts(movies, compute_rating_histogram(ratings), row_id, metadata)
    return joined.selectExpr(*MOVIE_COLUMNS, *HISTOGRAM_COLUMNS)
