"""Cast the metadata export's string columns, deduplicate films and explode list fields."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.casts import to_date, to_flag, to_integer, to_number
from reelforge.functions.json_values import as_string, from_python_literal
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.operators.profiling import audit_conversions

# Cast function for each numeric and date column.
COLUMN_CASTS = {
    "id": to_integer,
    "budget": to_integer,
    "vote_count": to_integer,
    "revenue": to_number,
    "runtime": to_number,
    "popularity": to_number,
    "vote_average": to_number,
    "release_date": to_date,
}

# Columns that must cast successfully in a strict load, mapped to whether they are nullable.
STRICT_COLUMNS = {"budget": False, "id": True, "popularity": True, "release_date": True}

# Columns that hold a list of objects with a `name` key. The last holds a single such object.
LIST_FIELDS = (
    "genres",
    "spoken_languages",
    "production_companies",
    "production_countries",
    "belongs_to_collection",
)


def is_non_adult() -> Column:
    """Check whether a raw row is flagged as non-adult."""
    return F.col("adult") == "False"


def filter_non_adult(raw: DataFrame) -> DataFrame:
    """Keep rows flagged as non-adult. This also drops corrupt rows, whose flag is invalid."""
    return raw.filter(is_non_adult())


@cache
def _build_cast_expressions() -> dict[str, Column]:
    cast_exprs = {name: cast_fn(F.col(name)) for name, cast_fn in COLUMN_CASTS.items()}
    return {**cast_exprs, "video": to_flag(F.col("video"))}


def cast_metadata(raw: DataFrame) -> DataFrame:
    """Keep non-adult rows and cast their columns. Values that fail to cast become null."""
    return filter_non_adult(raw).drop("adult").withColumns(_build_cast_expressions())


def build_conversion_report(raw: DataFrame) -> DataFrame:
    """Count missing values, failed casts and successful casts per column for `cast_metadata`."""
    return audit_conversions(filter_non_adult(raw), COLUMN_CASTS, "ord")


def with_failed_columns(raw: DataFrame) -> DataFrame:
    """Return uncast non-adult rows, with `failed_columns` listing their invalid strict columns."""

    def name_if_failed(name: str, nullable: bool) -> Column:
        failed = _build_cast_expressions()[name].isNull()
        return F.when(failed & F.col(name).isNotNull() if nullable else failed, name)

    failed_names = F.array(*[name_if_failed(*rule) for rule in STRICT_COLUMNS.items()])
    return filter_non_adult(raw).withColumn(
        "failed_columns", F.array_compact(failed_names)
    )


def deduplicate_metadata(metadata: DataFrame) -> DataFrame:
    """Deduplicate typed rows by `id`, keeping the first in file order. Null ids are dropped."""
    return deduplicate_keep_first(
        metadata.filter(F.col("id").isNotNull()), ["id"], ["ord"]
    )


def films(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one typed row per film in a raw export, with `id`, `ord` and `columns`."""
    return deduplicate_metadata(cast_metadata(raw).select("id", "ord", *columns))


def extract_names(field: str) -> Column:
    """Extract the name of each object in a `LIST_FIELDS` column, using null for missing names.

    The whole result is null if the input is truncated or malformed.
    """
    objects = from_python_literal(F.col(field), "array<struct<name:variant>>")
    return F.transform(objects, lambda entry: as_string(entry["name"]))


@cache
def genre_names() -> Column:
    """Return a film's distinct genres in source order, or an empty array if it has none."""
    return F.coalesce(
        F.array_distinct(F.array_compact(extract_names("genres"))), F.array()
    )


def extract_film_genres(raw: DataFrame, *columns: str) -> DataFrame:
    """Return one row per film in a raw export, with `movie_id`, a `genres` array and `columns`."""
    return films(raw, "genres", *columns).select(
        F.col("id").alias("movie_id"), genre_names().alias("genres"), *columns
    )


def explode_list_fields(
    films_df: DataFrame, fields: Sequence[str] = LIST_FIELDS
) -> DataFrame:
    """Explode to one row per film `id`, `field` and distinct `name`, with its first `position`."""
    name_arrays = films_df.select(
        "id", *[extract_names(field).alias(field) for field in fields]
    )
    is_first_occurrence = (
        F.col("position") == F.array_position("names", F.col("name")) - 1
    )
    return (
        name_arrays.unpivot("id", list(fields), "field", "names")
        .select("*", F.posexplode("names").alias("position", "name"))
        .filter(is_first_occurrence)
        .select("id", "field", "name", F.col("position").cast("bigint"))
    )
