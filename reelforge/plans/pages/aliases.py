"""Detect unknown page keys that are likely aliases of fields the pipeline reads.

An alias has a name similar to one of the field's keys, holds similar values, and rarely co-occurs
with the field in the same record.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.catalog.pages import FIELD_KEYS, SERIES_KEY, TITLE_KEYS
from reelforge.functions.columns import string_array, string_map
from reelforge.functions.text import mask_digit_runs, to_lower_alphanumeric
from reelforge.operators.dedup import get_top_n_per_key
from reelforge.operators.joins import join_spread
from reelforge.operators.records import explode_record_cells
from reelforge.sinks.scratch import stage
from reelforge.sources.page_files import read_delivered_pages, read_scraped_pages

# Maps each of a field's source keys to its canonical key.
CANONICAL_KEYS = {key: keys[-1] for keys in FIELD_KEYS.values() for key in keys}
KNOWN_KEYS = (*CANONICAL_KEYS, *TITLE_KEYS, SERIES_KEY)


def suggest_key_aliases(
    spark: SparkSession, data_dir: str, min_score: float = 0.4
) -> DataFrame:
    """Suggest key aliases for the scraped and delivered pages; see `suggest_canonical_keys`."""
    scraped_pages = read_scraped_pages(spark, data_dir).selectExpr(
        "record", "false AS is_new"
    )
    delivered_pages = read_delivered_pages(spark, data_dir).selectExpr(
        "record", "true AS is_new"
    )
    return suggest_canonical_keys(scraped_pages.union(delivered_pages), min_score)


def suggest_canonical_keys(records: DataFrame, min_score: float) -> DataFrame:
    """Return the best `canonical_key` per unknown `key_name`, if it scores at least `min_score`.

    `score` is the mean of `name_similarity` and `value_overlap`, multiplied by 1 - `co_occurrence`.
    `value_overlap` is the fraction of the key's items that also occur in the field, and
    `co_occurrence` is the fraction of the key's `records` that also contain the field. `is_new` is
    true if all of the key's records are new.
    """
    canonical_map = string_map(CANONICAL_KEYS)
    fields = F.array_compact(
        F.transform(F.map_keys("record"), lambda key: canonical_map[key])
    )
    cells = explode_record_cells(
        records.withColumn("fields", fields), "is_new", "fields"
    )
    unknown_cells = stage(
        cells.filter(~F.col("key_name").isin(*KNOWN_KEYS)), "unknown-cells"
    )
    known_cells = cells.select(
        canonical_map[F.col("key_name")].alias("canonical_key"), "items"
    ).dropna()

    join_keys = ["key_name", "canonical_key"]
    pair_stats = _compute_co_occurrence(unknown_cells).join(
        _count_shared_items(unknown_cells, known_cells), join_keys, "left"
    )
    mean_similarity = (F.col("name_similarity") + F.col("value_overlap")) / 2
    scored_pairs = pair_stats.select(
        "key_name",
        "canonical_key",
        "records",
        "is_new",
        _name_similarity(canonical_map).alias("name_similarity"),
        F.zeroifnull(F.try_divide("shared_items", "items")).alias("value_overlap"),
        "co_occurrence",
    ).withColumn("score", mean_similarity * (1 - F.col("co_occurrence")))
    candidates = scored_pairs.filter(F.col("score") >= min_score)
    return get_top_n_per_key(
        candidates, ["key_name"], [F.desc("score"), "canonical_key"], 1
    ).drop("place")


def _compute_co_occurrence(unknown_cells: DataFrame) -> DataFrame:
    """Compute each unknown key's totals and its `co_occurrence` with every known field."""
    canonical_keys = string_array(keys[-1] for keys in FIELD_KEYS.values())
    co_occurs = F.array_contains("fields", F.col("canonical_key"))
    return (
        unknown_cells.withColumn("canonical_key", F.explode(canonical_keys))
        .groupBy("key_name", "canonical_key")
        .agg(
            F.count("*").alias("records"),
            F.sum(F.size("items")).alias("items"),
            F.every("is_new").alias("is_new"),
            F.avg(co_occurs.cast("int")).alias("co_occurrence"),
        )
    )


def _count_shared_items(unknown_cells: DataFrame, known_cells: DataFrame) -> DataFrame:
    """Count the items of each unknown key that also occur in each field, after masking digits."""
    pattern = F.explode(
        F.transform("items", lambda item: mask_digit_runs(F.trim(item)))
    ).alias("shape")
    field_patterns = stage(
        known_cells.select("canonical_key", pattern).distinct(), "field-shapes"
    )
    key_patterns = (
        unknown_cells.select("key_name", pattern).groupBy("key_name", "shape").count()
    )
    return (
        join_spread(key_patterns, field_patterns, ["shape"], spread_by=["key_name"])
        .groupBy("key_name", "canonical_key")
        .agg(F.sum("count").alias("shared_items"))
    )


def _name_similarity(canonical_map: Column) -> Column:
    """Return the highest Levenshtein similarity (0 to 1) of `key_name` to any key of the field."""
    normalized_name = to_lower_alphanumeric(F.col("key_name"))

    def compute_similarity(key: Column) -> Column:
        normalized_alias = to_lower_alphanumeric(key)
        return 1 - F.levenshtein(normalized_name, normalized_alias) / F.greatest(
            F.length(normalized_name), F.length(normalized_alias)
        )

    field_aliases = F.map_filter(
        canonical_map, lambda _, field: field == F.col("canonical_key")
    )
    return F.array_max(F.transform(F.map_keys(field_aliases), compute_similarity))
