"""Parse and transform JSON objects that have no fixed schema.

Each object is stored as a *record*, a `map<string,variant>`. Unlike inferred columns, map keys are
case-sensitive, and variants distinguish JSON null from a missing key and "[1]" from an array.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.columns import bind_once, string_array

RECORD_TYPE = "map<string,variant>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LENIENT_JSON = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
_PYTHON_STRING = "|".join(rf"{quote}(?:[^{quote}\\]++|\\.)*+{quote}" for quote in "'\"")

# Spark ignores trailing content after the first JSON value. To detect it, input is parsed as
# `[<text>,<sentinel>]`: it is one complete value if and only if the sentinel is the second element.
# The sentinel is randomly generated on each run, so it cannot collide with the input.
_SENTINEL_KEY = f"end-of-text-{uuid.uuid4().hex}"
_SENTINEL = f'{{"{_SENTINEL_KEY}":0}}'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let this module's parsers accept duplicate keys in nested objects, keeping the last value.

    Spark only exposes this as a session setting. Without it, such input is treated as malformed.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse `text` into a record. Return null unless it is exactly one JSON object."""

    def extract_valid_object(parsed: Column) -> Column:
        is_complete = (F.size(parsed) == 2) & F.get(parsed, 1)[
            _SENTINEL_KEY
        ].isNotNull()
        return F.when(is_complete, _deduplicate_keys(F.get(parsed, 0)))

    return bind_once(
        _parse_with_sentinel(text, RECORD_TYPE, _SENTINEL), extract_valid_object
    )


def parse_object_array(text: Column) -> Column:
    """Parse `text` into records. Return null unless it is exactly one JSON array of objects."""

    def extract_valid_array(parsed: Column) -> Column:
        records = F.get(parsed, 0)
        is_complete = (F.size(parsed) == 2) & F.get(F.get(parsed, 1), 0)[
            _SENTINEL_KEY
        ].isNotNull()
        has_only_objects = F.forall(records, lambda record: record.isNotNull())
        return F.when(
            is_complete & has_only_objects, F.transform(records, _deduplicate_keys)
        )

    return bind_once(
        _parse_with_sentinel(text, f"array<{RECORD_TYPE}>", f"[{_SENTINEL}]"),
        extract_valid_array,
    )


def _parse_with_sentinel(text: Column, value_type: str, sentinel: str) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f",{sentinel}]"))
    return F.from_json(wrapped, f"array<{value_type}>", _STRICT_JSON)


def _deduplicate_keys(record: Column) -> Column:
    """Keep only the last entry for each key, since Spark's parser retains duplicates."""
    keys = F.map_keys(record)
    size = F.size(record)
    last_entries = F.filter(
        F.map_entries(record),
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, size), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < size
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(record)


def from_python_literal(text: Column, schema: str) -> Column:
    """Parse Python list and dict literals. Return null for truncated input.

    Apart from single quotes, they differ from JSON in using `None` and two-digit hex escapes.
    """
    text = F.regexp_replace(
        text, rf"\G((?:[^'\"N]++|{_PYTHON_STRING})*+)None", "$1null"
    )
    text = F.regexp_replace(text, r"\G((?:[^\\]++|\\[^x])*+)\\x", r"$1\\u00")
    return F.from_json(text, schema, _LENIENT_JSON)


def get_first_present_value(record: Column, keys: Sequence[str]) -> Column:
    """Return the value of the first of `keys` present in the record, even if it is JSON null."""
    values = [record[key] for key in keys]
    return F.coalesce(*values) if len(values) > 1 else values[0]


def has_any_key(record: Column, keys: Sequence[str]) -> Column:
    """Check whether any of `keys` is present, even as JSON null. A null record has no keys."""
    return get_first_present_value(record, keys).isNotNull()


def nest_keys(record: Column, keys: Sequence[str], parent_key: str) -> Column:
    """Move `keys` into an object under `parent_key`. A record with none of them is unchanged."""
    selected = F.map_filter(record, lambda key, _: key.isin(*keys))
    remaining = F.map_filter(record, lambda key, _: ~key.isin(*keys, parent_key))
    nested = F.create_map(F.lit(parent_key), F.to_variant_object(selected))
    return F.when(F.size(selected) > 0, F.map_concat(remaining, nested)).otherwise(
        record
    )


def merge_key_aliases(record: Column, aliases: Mapping[str, Sequence[str]]) -> Column:
    """Replace each field's aliases with its canonical key, taking the first value present.

    `aliases` maps each canonical key to all of its aliases, including itself.
    """
    alias_keys = [key for keys in aliases.values() for key in keys]
    merged = F.map_from_arrays(
        string_array(aliases),
        F.array(*[get_first_present_value(record, keys) for keys in aliases.values()]),
    )
    return F.map_concat(
        F.map_filter(record, lambda key, _: ~key.isin(*alias_keys)),
        F.map_filter(merged, lambda _, value: value.isNotNull()),
    )


def has_value(value: Column) -> Column:
    """Check whether a value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def get_value_type(value: Column) -> Column:
    """Classify a variant value as 'string', 'list', 'null' or 'other'."""
    type_name = F.schema_of_variant(value)
    return (
        F.when(type_name == "STRING", "string")
        .when(type_name.startswith("ARRAY"), "list")
        .when(type_name == "VOID", "null")
        .otherwise("other")
    )


def as_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_items(value: Column) -> Column:
    """Cast to a string array, wrapping a non-array value as one element. JSON null becomes null."""
    singleton_array = F.when(has_value(value), F.array(value.cast("string")))
    return F.coalesce(value.try_cast("array<string>"), singleton_array)


def as_text(value: Column) -> Column:
    """Cast to a string, joining array elements with single spaces. JSON null becomes null."""
    return F.coalesce(
        F.array_join(value.try_cast("array<string>"), " "), value.cast("string")
    )
