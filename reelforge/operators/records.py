"""Operators for JSON records with varying keys, stored in a map column named `record`."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.columns import (
    bind_once,
    quoted,
    string_array,
    string_map,
    with_pushdown_barrier,
)
from reelforge.functions.json_values import (
    allow_duplicate_keys,
    as_items,
    has_value,
    parse_object,
)
from reelforge.operators.pivot import collect_pivot_values


def parse_records(df: DataFrame, json_column: str) -> DataFrame:
    """Replace a JSON string column with the parsed `record`, which is null for malformed JSON."""
    allow_duplicate_keys(df.sparkSession)
    return with_pushdown_barrier(df, "record", _parse_record_column(json_column)).drop(
        json_column
    )


@cache
def _parse_record_column(json_column: str) -> Column:
    return parse_object(F.col(json_column))


def explode_record_entries(records: DataFrame, *columns: str) -> DataFrame:
    """Explode each record to one row per key with `columns`, `key_name` and the variant `value`."""
    return records.select(*columns, F.explode("record").alias("key_name", "value"))


def explode_record_cells(records: DataFrame, *columns: str) -> DataFrame:
    """Explode each record to one row per populated key with `columns`, `key_name` and `items`."""
    entries = explode_record_entries(records, *columns).filter(
        has_value(F.col("value"))
    )
    return entries.select(*columns, "key_name", as_items(F.col("value")).alias("items"))


def count_keys(records: DataFrame, *group_columns: str) -> DataFrame:
    """Count the `records` containing each `key_name`, per group.

    The row with a null `key_name` holds the group's total, so one pass computes both counts.
    """
    keys = F.array_prepend(F.map_keys("record"), F.lit(None).cast("string"))
    exploded = records.select(*group_columns, F.explode_outer(keys).alias("key_name"))
    return exploded.groupBy(*group_columns, "key_name").agg(
        F.count("*").alias("records")
    )


def count_nulls_by_key(records: DataFrame) -> DataFrame:
    """Return the same report as `profiling.count_nulls`, treating each record key as a column."""
    non_null_count = F.count_if(has_value(F.col("value"))).alias("filled")
    total_rows = records.agg(F.count("*")).scalar()
    return (
        explode_record_entries(records)
        .groupBy(F.col("key_name").alias("column_name"))
        .agg(non_null_count)
        .withColumn("total_rows", total_rows)
        .selectExpr("column_name", "total_rows", "total_rows - filled AS null_rows")
    )


def collect_sorted_keys(records: DataFrame) -> list[str]:
    """Collect the distinct keys in code-point order, subject to the pivot column limit."""
    return collect_pivot_values(
        records.select(F.explode(F.map_keys("record")).alias("key")), "key"
    )


def normalize_column_names(
    keys: Iterable[str], reserved: Iterable[str] = ()
) -> dict[str, str]:
    """Map each key to a unique snake_case column name that is not in `reserved`.

    Keys that differ only in case, whitespace or punctuation are disambiguated by a numeric suffix.
    """
    used_names = {name.lower() for name in reserved}
    column_mapping = {}
    for key in keys:
        base_name = re.sub(r"[^a-z0-9]+", "_", key.lower()).strip("_") or "key"
        name, suffix = base_name, 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        column_mapping[key] = name
    return column_mapping


def build_column_name_table(
    spark: SparkSession, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Convert a `normalize_column_names` mapping to a DataFrame of `key_name` and `column_name`."""
    entries = F.explode(string_map(column_mapping)).alias("key_name", "column_name")
    return spark.range(1, numPartitions=1).select(entries)


def pivot_records(records: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Replace `record` with one `array<string>` column per mapped key, null where it is absent."""
    items = F.transform_values("record", lambda _, value: as_items(value))
    values = bind_once(
        items,
        lambda by_key: F.transform(
            string_array(column_mapping), lambda key: by_key[key]
        ),
    )
    select_exprs = [
        f"record[{i}] AS {quoted(name)}"
        for i, name in enumerate(column_mapping.values())
    ]
    return (
        records.withColumn("record", values)
        .selectExpr("*", *select_exprs)
        .drop("record")
    )


def unpivot_records(
    df: DataFrame, column_mapping: Mapping[str, str], id_columns: Sequence[str]
) -> DataFrame:
    """Reverse `pivot_records` to one row of `id_columns`, `key_name` and `items` per non-null cell."""
    values = F.array(*column_mapping.values()).cast("array<array<string>>")
    exploded = df.select(*id_columns, F.posexplode(values).alias("_column", "items"))
    key_name = F.get(string_array(column_mapping), "_column").alias("key_name")
    return exploded.filter(F.col("items").isNotNull()).select(
        *id_columns, key_name, "items"
    )
