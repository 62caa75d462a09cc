"""Exploratory profiling of a new scrape's records, keys and values."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog import pages
from reelforge.functions.columns import string_array
from reelforge.functions.json_values import as_items, has_value, get_value_type
from reelforge.functions.sketches import estimate_distinct_count, build_hll_sketch
from reelforge.operators import records
from reelforge.operators.ordering import head_rows, slice_rows, tail_rows, with_position
from reelforge.sinks.scratch import stage
from reelforge.sinks.targets import folder_target
from reelforge.sources.page_files import read_scraped_pages
from reelforge.sources.tables import WIKI_RECORDS

STAGES = ("raw", "directed_and_linked", "films", "titles_folded")
VALUE_KINDS = ("string", "list", "null", "other")


def explore_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and list the keys remaining after each filtering or title-nesting stage."""
    classified_pages = read_scraped_pages(spark, data_dir).withColumn(
        "verdict", pages.verdict()
    )
    verdict, key = F.col("verdict"), F.col("key_name")
    stages_reached = (
        F.when(verdict == "film", 4).when(verdict == "series", 2).otherwise(1)
    )
    is_nested_title = (F.col("stage") == "titles_folded") & key.isin(*pages.TITLE_KEYS)
    counts = (
        records.count_keys(classified_pages, "verdict")
        .withColumn(
            "stage", F.explode(F.slice(string_array(STAGES), 1, stages_reached))
        )
        .withColumn(
            "key_name", F.when(is_nested_title, pages.ALT_TITLES).otherwise(key)
        )
    )
    stage_defaults = spark.range(1).select(
        F.explode(string_array(STAGES)).alias("stage"), F.lit(0).alias("records")
    )
    return (
        counts.unionByName(stage_defaults, allowMissingColumns=True)
        .groupBy("stage")
        .agg(
            F.sum(F.when(key.isNull(), F.col("records"))).alias("records"),
            F.size(F.collect_set(key)).cast("bigint").alias("key_count"),
            F.sort_array(F.collect_set(key)).alias("key_names"),
        )
    )


def wiki_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key with its sort rank, frequency and counts by value type."""
    classified_pages = read_scraped_pages(spark, data_dir).withColumn(
        "is_film", pages.verdict() == "film"
    )
    counts = (
        records.explode_record_entries(classified_pages, "is_film")
        .withColumn("kind", get_value_type(F.col("value")))
        .groupBy("key_name")
        .agg(
            F.count("*").alias("records"),
            *[
                F.count_if(F.col("kind") == kind).alias(f"as_{kind}")
                for kind in VALUE_KINDS
            ],
            F.count_if("is_film").alias("film_records"),
        )
    )
    ranked_keys = with_position(stage(counts, "keys"), ["key_name"])
    return ranked_keys.selectExpr(
        "key_name", "position + 1 AS sort_rank", *counts.columns[1:]
    )


def peek_wiki_records(
    spark: SparkSession, data_dir: str, count: int = 5, slice_start: int = 3600
) -> DataFrame:
    """Preview `count` raw records each from the head, the tail and offset `slice_start`."""
    raw_records = WIKI_RECORDS.read(spark, data_dir)
    ordinals = raw_records.select("ord")
    sections = {
        "head": head_rows(ordinals, "ord", count),
        "tail": tail_rows(ordinals, "ord", count),
        "slice": slice_rows(ordinals, "ord", slice_start, slice_start + count),
    }
    labelled_sections = [
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    ]
    # Select at most 3 * count rows using `ord` alone, so only their row groups are read in full.
    selected_ordinals = stage(
        reduce(DataFrame.unionByName, labelled_sections), "chosen"
    )
    selected_records = raw_records.filter(
        F.col("ord").isin([row.ord for row in selected_ordinals.collect()])
    )
    return selected_records.join(selected_ordinals, "ord").select(
        "section", "position", "ord", "page_json"
    )


def pages_with_arabic_title(
    spark: SparkSession, data_dir: str, key: str = "Arabic"
) -> DataFrame:
    """Find all pages, including non-films, that have a value for the given sparse title key."""
    value = F.col("record")[key]
    return (
        read_scraped_pages(spark, data_dir)
        .filter(has_value(value))
        .select(
            "ord",
            pages.page_column("url").alias("url"),
            as_items(value).alias("titles"),
        )
    )


def tabulate_wiki_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Pivot the records into a wide table with one column per key.

    Writes the table to `wide_pages` and the key-to-column mapping to `wide_pages_columns`. Returns
    the stored table's non-null cells in long format.
    """
    scraped_pages = read_scraped_pages(spark, data_dir)
    column_names = records.normalize_column_names(
        records.collect_sorted_keys(scraped_pages), reserved=scraped_pages.columns
    )
    sink = folder_target(spark, target)
    wide_pages = sink.replace(
        "wide_pages", records.pivot_records(scraped_pages, column_names)
    )
    sink.replace(
        "wide_pages_columns", records.build_column_name_table(spark, column_names)
    )
    return records.unpivot_records(wide_pages, column_names, ["ord"])


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each key's cardinality to distinguish identifiers from categorical fields."""
    estimate = estimate_distinct_count(
        build_hll_sketch(F.to_json("items")), F.count("*")
    )
    return (
        records.explode_record_cells(read_scraped_pages(spark, data_dir))
        .groupBy("key_name")
        .agg(F.count("*").alias("cells"), estimate.alias("distinct_values"))
    )
