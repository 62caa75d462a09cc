"""Audits of silent data loss in page parsing, alias resolution and deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelforge.catalog import pages
from reelforge.functions.careful_readings import (
    careful_date,
    careful_dollars,
    careful_minutes,
)
from reelforge.functions.columns import string_array
from reelforge.functions.json_values import as_items, has_value
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.sources.page_files import read_scraped_pages

CAREFUL_PARSERS = {
    "box_office": careful_dollars,
    "budget": careful_dollars,
    "release_date": careful_date,
    "running_time": careful_minutes,
}


def misread_page_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List film page values for which the pipeline's parsers and `CAREFUL_PARSERS` disagree.

    The pipeline parses 'July 4, 1990' as 1990-01-01 and '1.5 hours' as 300 minutes. These look
    valid, so parse failure counts miss them. Dates and numbers are returned in separate columns.
    """

    def build_comparison_struct(field: str) -> Column:
        text = pages.get_field_text(field)
        parsed_values = [pages.page_column(field), CAREFUL_PARSERS[field](text)]
        null_padding = [F.lit(None), F.lit(None)]
        columns = (
            null_padding + parsed_values
            if field == "release_date"
            else parsed_values + null_padding
        )
        return F.struct(F.lit(field), text, *columns).cast(
            "struct<field: string, text: string, loaded_number: double, careful_number: double, "
            "loaded_date: date, careful_date: date>"
        )

    return (
        pages.filter_film_pages(read_scraped_pages(spark, data_dir))
        .select(
            "ord", F.inline(F.array(*map(build_comparison_struct, CAREFUL_PARSERS)))
        )
        .filter("careful_number IS NOT NULL OR careful_date IS NOT NULL")
        .filter(
            "NOT (loaded_number <=> careful_number AND loaded_date <=> careful_date)"
        )
    )


def overruled_alias_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List items dropped from a film page because it has a higher-priority key for the same field.

    For example, a page with both 'Story by' and 'Screenplay by' uses only the first for writers.
    """

    def find_present_keys(field: str) -> Column:
        keys = string_array(pages.FIELD_KEYS[field])
        present_keys = F.filter(keys, lambda key: F.map_contains_key("record", key))
        return F.struct(F.lit(field).alias("field"), present_keys.alias("keys"))

    def get_items(key_column: str) -> Column:
        return F.coalesce(
            F.array_compact(as_items(F.col("record")[F.col(key_column)])), F.array()
        )

    aliased_fields = [
        field for field, keys in pages.FIELD_KEYS.items() if len(keys) > 1
    ]
    return (
        pages.filter_film_pages(read_scraped_pages(spark, data_dir))
        .select("*", F.inline(F.array(*map(find_present_keys, aliased_fields))))
        .filter(F.size("keys") > 1)
        .selectExpr(
            "*",
            "keys[0] AS kept_key",
            "explode(slice(keys, 2, size(keys))) AS lost_key",
        )
        .withColumn(
            "lost_items", F.array_except(get_items("lost_key"), get_items("kept_key"))
        )
        .filter(F.size("lost_items") > 0)
        .select("ord", "field", "kept_key", "lost_key", "lost_items")
    )


def gaps_fillable_from_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that are missing from a retained film page but present in a dropped duplicate.

    `items` comes from the first such duplicate; `repeats` counts the duplicates with the field.
    """
    field_values = F.map_from_arrays(
        string_array(pages.FIELD_KEYS),
        F.array(*map(pages.field_value, pages.FIELD_KEYS)),
    )
    films = pages.with_page_columns(
        pages.filter_film_pages(read_scraped_pages(spark, data_dir)), ["imdb_id"]
    )
    cells = (
        films.filter(F.col("imdb_id").isNotNull())
        .select("imdb_id", "ord", F.explode(field_values).alias("field", "value"))
        .filter(has_value(F.col("value")))
        .select("imdb_id", "field", "ord", as_items(F.col("value")).alias("items"))
    )
    first_values = deduplicate_keep_first(
        cells, ["imdb_id", "field"], ["ord"], repeats=F.count("*")
    )
    # The retained page always has an IMDb link, so its `ord` is the minimum across all fields.
    kept_ord = F.min("ord").over(Window.partitionBy("imdb_id"))
    return (
        first_values.withColumn("kept_ord", kept_ord)
        .filter(F.col("ord") > F.col("kept_ord"))
        .selectExpr(
            "imdb_id", "field", "kept_ord", "ord AS repeat_ord", "items", "repeats"
        )
    )
