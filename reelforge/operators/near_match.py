"""Fuzzy join keys that match if and only if two strings are within edit distance 1.

Index keys are the string itself and each variant with one character replaced by a wildcard. Probe
keys are the string itself and each possible single edit, with a wildcard for the substituted or
inserted character. Matching is then an equi-join that needs no verification step.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.functions.columns import hash_if_long
from reelforge.operators.joins import join_spread
from reelforge.session import get_task_count_for_rows
from reelforge.sinks.scratch import stage

# Must not occur in the input strings.
WILDCARD = "?"


def filter_match_candidates(
    df: DataFrame, probes: DataFrame, text_col: str
) -> DataFrame:
    """Return the distinct rows of `df` that could match `probes`, as a prefilter for indexing.

    A single edit leaves either the first or second half of a string unchanged. Checking this takes
    two keys per string, whereas indexing takes one per character.
    """
    length = F.length(text_col)
    probe_keys = F.concat(
        *[_half_keys(text_col, length + delta) for delta in (-1, 0, 1)]
    )
    index_halves = df.withColumn("_half", F.explode(_half_keys(text_col, length)))
    probe_halves = stage(
        probes.select(F.explode(probe_keys).alias("_half")).distinct(), "probed-halves"
    )
    candidates = join_spread(
        index_halves, probe_halves, ["_half"], spread_by=df.columns, how="left_semi"
    )
    return candidates.drop("_half").distinct()


def _half_keys(text_col: str, length: Column) -> Column:
    half_length = F.shiftright(length - 1, 1)
    return F.array(
        F.xxhash64(length, F.left(text_col, half_length)),
        F.xxhash64(F.right(text_col, half_length), length),
    )


def explode_index_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each string into one row per index `edit_key`, dropping `text_col`."""
    exploded_df = df.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    position = F.col("_place")
    key = F.when(position == 0, F.col(text_col)).otherwise(
        _splice(text_col, position, WILDCARD, 1)
    )
    return exploded_df.withColumn("edit_key", hash_if_long(key)).drop(
        text_col, "_place"
    )


def explode_probe_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each string into one row per probe `edit_key`, dropping `text_col`.

    `edits` holds the key's edit distance, 0 or 1.
    """
    exploded_df = df.withColumn(
        "_place", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )
    position = F.col("_place")
    keys = F.array(
        F.when(position == 0, F.col(text_col)),
        F.when(position > 0, _splice(text_col, position, WILDCARD, 1)),
        F.when(position > 0, _splice(text_col, position, "", 1)),
        _splice(text_col, position + 1, WILDCARD, 0),
    )
    return (
        exploded_df.select("*", F.posexplode(keys).alias("edits", "edit_key"))
        .filter(F.col("edit_key").isNotNull())
        .withColumn("edits", (F.col("edits") > 0).cast("bigint"))
        .withColumn("edit_key", hash_if_long(F.col("edit_key")))
        .drop(text_col, "_place")
    )


def find_one_edit_pairs(df: DataFrame, text_col: str) -> DataFrame:
    """Return all row pairs at edit distance 1, as structs `a` and `b`.

    `df` must be a stored or staged table. Edit keys are only generated after the shuffle. A key
    has its wildcard in one half, and two strings that share the key also share the other half, so
    partitioning by each half co-locates them.
    """
    length = F.length(text_col)
    num_partitions = get_task_count_for_rows(
        df.sparkSession, df.agg(F.sum(length)).first()[0] or 0
    )

    def build_edit_keys(alias: str, *replace_lengths: int) -> DataFrame:
        """Build keys in which the wildcard replaces n characters, for n in `replace_lengths`."""
        key_length = length + 1 - F.col("_removed")
        in_first_half = F.col("_at_start")
        midpoint = F.shiftright(key_length, 1)
        unchanged_half = F.when(
            in_first_half, F.right(text_col, key_length - midpoint)
        ).otherwise(F.left(text_col, midpoint))
        start_pos = F.when(in_first_half, 1).otherwise(midpoint + 1)
        end_pos = F.when(in_first_half, midpoint).otherwise(key_length)
        key = F.xxhash64(F.overlay(text_col, F.lit(WILDCARD), "_place", "_removed"))
        return (
            df.withColumn("_removed", F.explode(F.lit(list(replace_lengths))))
            .withColumn("_at_start", F.explode(F.lit([True, False])))
            .filter(start_pos <= end_pos)
            .withColumn(
                "_task",
                F.pmod(
                    F.hash(key_length, in_first_half, unchanged_half),
                    F.lit(num_partitions),
                ),
            )
            .repartitionById(num_partitions, "_task")
            .withColumn("_place", F.explode(F.sequence(start_pos, end_pos)))
            .select("_task", key.alias("_key"), F.struct(*df.columns).alias(alias))
        )

    candidates = build_edit_keys("a", 0, 1).join(
        build_edit_keys("b", 1).hint("shuffle_hash"), ["_task", "_key"]
    )
    a, b = F.col("a")[text_col], F.col("b")[text_col]
    is_ordered = (F.length(a) < F.length(b)) | ((F.length(a) == F.length(b)) & (a < b))
    matches = candidates.filter((a != b) & is_ordered & (F.levenshtein(a, b, 1) == 1))
    return matches.select("a", "b").distinct()


def _splice(
    text_col: str, position: Column, replacement: str, replace_length: int
) -> Column:
    return F.overlay(text_col, F.lit(replacement), position, replace_length)
