"""Cleaning steps that turn a scrape into one typed row per film, each as a standalone job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog import pages
from reelforge.functions.json_values import RECORD_TYPE, as_items, has_any_key
from reelforge.operators.pivot import collect_pivot_values
from reelforge.operators.profiling import with_sparsity_check, count_nulls
from reelforge.operators.records import (
    normalize_column_names,
    count_nulls_by_key,
    build_column_name_table,
    parse_records,
    pivot_records,
)
from reelforge.sinks.scratch import stage
from reelforge.sinks.targets import folder_target
from reelforge.sources.page_files import read_scraped_pages

# Fields with multiple source keys, keyed by the output column that holds their unparsed items.
ALIASED_FIELDS = {
    "writers": "writers",
    "release_text": "release_date",
    "composers": "composers",
    "producers": "producers",
    "production_companies": "production_companies",
    "country": "country",
    "director": "director",
    "distributor": "distributor",
    "editors": "editors",
    "running_time_text": "running_time",
}


def select_film_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its keys, labelling it as a film or with an exclusion reason."""
    return read_scraped_pages(spark, data_dir).select(
        "ord", pages.verdict().alias("verdict"), pages.page_column("url").alias("url")
    )


def fold_alt_titles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Nest each film page's alternate titles under a single key, and list them.

    Writes the records as JSON to table `folded_pages`, where `has_titles` marks those that
    changed. Returns one row per page and title key (`label`); `titles` is null where the source
    value is JSON null.
    """
    films = pages.filter_film_pages(read_scraped_pages(spark, data_dir))
    flagged_pages = films.withColumn(
        "has_titles", has_any_key(F.col("record"), pages.TITLE_KEYS)
    )
    nested_pages = pages.nest_alt_titles(flagged_pages)
    json_pages = nested_pages.select(
        "ord", F.to_json("record").alias("page_json"), "has_titles"
    )
    stored_pages = folder_target(spark, target).replace("folded_pages", json_pages)
    titles = F.col("record")[pages.ALT_TITLES].cast(RECORD_TYPE)
    return (
        parse_records(stored_pages.filter("has_titles"), "page_json")
        .select("ord", F.explode(titles).alias("label", "value"))
        .select("ord", "label", as_items(F.col("value")).alias("titles"))
    )


def merge_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ten aliased fields using the highest-priority key present on each film page."""
    fields = [
        as_items(pages.field_value(field)).alias(name)
        for name, field in ALIASED_FIELDS.items()
    ]
    return pages.filter_film_pages(read_scraped_pages(spark, data_dir)).select(
        "ord", *fields
    )


def dedup_wiki_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate film pages by IMDb ID, keeping the first; `copies` is the page count per ID."""
    deduplicated_pages = pages.clean_pages(read_scraped_pages(spark, data_dir), ["url"])
    return deduplicated_pages.select("ord", "imdb_id", "url", "copies")


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the nulls in each column of the harmonised film pages and drop sparse columns.

    Writes the columns that are under 90% null to table `pruned_pages`, and their source keys to
    `pruned_pages_columns`. Returns null counts for all columns, with a `kept` flag.
    """
    films = stage(
        pages.harmonise_pages(read_scraped_pages(spark, data_dir)), "film-pages"
    )
    # The ID extracted from the link overrides any record key named `imdb_id`.
    key_null_counts = count_nulls_by_key(films).filter(
        F.col("column_name") != "imdb_id"
    )
    column_names = normalize_column_names(
        _get_dense_keys(key_null_counts), reserved=films.columns
    )
    id_null_counts = count_nulls(films.select("imdb_id"))
    sink = folder_target(spark, target)
    pivot_input = films.select("ord", *_get_dense_keys(id_null_counts), "record")
    sink.replace("pruned_pages", pivot_records(pivot_input, column_names))
    sink.replace("pruned_pages_columns", build_column_name_table(spark, column_names))
    return with_sparsity_check(key_null_counts.unionByName(id_null_counts))


def clean_wiki_films(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Turn a scrape into one typed row per film, with amounts, dates and running times parsed.

    Writes table `film_pages`, which also keeps `alt_titles` and every other key under 90% null.
    Returns the columns required by downstream jobs, which are included regardless of sparsity.
    """
    films = stage(
        pages.harmonise_pages(read_scraped_pages(spark, data_dir)), "film-pages"
    )
    titles = F.col("record")[pages.ALT_TITLES].try_cast(RECORD_TYPE)
    typed_pages = pages.with_page_columns(films.select("ord", "record")).withColumn(
        pages.ALT_TITLES, F.transform_values(titles, lambda _, value: as_items(value))
    )
    typed_keys = {pages.ALT_TITLES, *(keys[-1] for keys in pages.FIELD_KEYS.values())}
    other_keys = [
        key
        for key in _get_dense_keys(count_nulls_by_key(films))
        if key not in typed_keys
    ]
    wide_pages = pivot_records(
        typed_pages, normalize_column_names(other_keys, reserved=typed_pages.columns)
    )
    stored_pages = folder_target(spark, target).replace("film_pages", wide_pages)
    return stored_pages.select("ord", *pages.PAGE_COLUMNS)


def _get_dense_keys(null_counts: DataFrame) -> list[str]:
    """Collect the keys under 90% null, bounded by ten times the average key count per record."""
    return collect_pivot_values(
        with_sparsity_check(null_counts).filter("kept"), "column_name"
    )
