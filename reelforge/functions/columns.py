"""Small helpers for building column expressions."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def string_array(strings: Iterable[str]) -> Column:
    """Build a constant array, sent to the JVM in one call rather than several per string."""
    return F.from_json(F.lit(json.dumps(list(strings))), "array<string>")


def string_map(mapping: Mapping[str, str]) -> Column:
    """Build a constant `map<string,string>` column."""
    return F.map_from_arrays(string_array(mapping), string_array(mapping.values()))


def unicode_pattern(pattern: str) -> str:
    r"""Adapt a Java regex so `\s` matches Unicode whitespace and `.` anything but a line feed.

    `\d` stays ASCII, because only ASCII digits can be cast to a number afterwards.
    """
    return "(?d)" + pattern.replace(r"\s", r"\p{IsWhite_Space}")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row even when downstream steps filter on it.

    Spark pushes a filter below a plain projection by inlining the projected expression into
    every predicate that references it. It cannot do that with the output of a generator.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def hash_if_long(text: Column) -> Column:
    """Return a compact comparison key: the text, or its SHA-256 if it has 64 or more characters."""
    return F.when(F.length(text) >= 64, F.sha2(text, 256)).otherwise(text)


def fill_zero(primary: Column, fallback: Column) -> Column:
    """Replace `primary` with `fallback` where it is 0 (unknown). Nulls are preserved."""
    return F.when(primary == 0, fallback).otherwise(primary)
