"""Equi-joins that handle data skew by salting hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. The
lookup side here is nearly always an aggregate on the join key, so hot keys are salted explicitly:
their rows are distributed across many tasks, and their lookup rows are replicated to each of them.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelforge.functions.columns import quoted
from reelforge.session import (
    fits_broadcast,
    get_shuffle_partitions,
    get_task_count_for_table,
)

# Session config key and default for the row count above which a key is considered hot.
HOT_KEY_SETTING = "spark.reelforge.hotKeyRows"
HOT_KEY_ROWS = 10_000
# With this many hot keys tracked per task, any other key has under 1/8 of an average task's rows.
HOT_KEYS_PER_TASK = 8
_MIN_HOT_KEY_LIMIT = 1_000

_SALT_COLUMN = "_salt"
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes grouped by salt bucket count. Affects partitioning only, never results."""

    hashes: Mapping[int, Sequence[int]]

    def ways_of(self, on: Sequence[str]) -> Column:
        """Return the number of salt buckets for each row's join key."""
        key_hash = f"xxhash64({', '.join(map(quoted, on))})"
        cases = [
            f"WHEN {key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_salts}"
            for num_salts, hashes in self.hashes.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def salt(
        self, facts: DataFrame, on: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Assign each hot key row a deterministic salt that is stable across task retries."""
        if not self.hashes:
            return facts
        return facts.withColumn(
            _SALT_COLUMN, F.pmod(F.hash(*spread_by), self.ways_of(on))
        )

    def deal(
        self, facts: DataFrame, on: Sequence[str], spread_by: Sequence[str]
    ) -> DataFrame:
        """Salt `facts` and repartition by the join columns into a fixed number of partitions."""
        return self.salt(facts, on, spread_by).repartition(
            get_task_count_for_table(facts), *self.join_columns(on)
        )

    def copy(self, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate the lookup rows of hot keys once per salt value."""
        if not self.hashes:
            return lookup
        return lookup.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.ways_of(on) - 1))
        )

    def join_columns(self, on: Sequence[str]) -> list[str]:
        """Return the join keys, plus the salt column if there are any hot keys."""
        return [*on, _SALT_COLUMN] if self.hashes else list(on)


def hot_key_rows(spark: SparkSession, fan_out: int = 1) -> int:
    """Return the row count above which a key is hot, given `fan_out` matches per row."""
    return math.ceil(int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS))) / fan_out)


def find_hot_keys(df: DataFrame, on: Sequence[str], fan_out: int = 1) -> HotKeys:
    """Find the most frequent hot keys in a single scan of the key columns."""
    rows_per_task = hot_key_rows(df.sparkSession, fan_out)
    key_counts = df.groupBy(F.xxhash64(*on).alias("hash")).agg(
        F.count("*").alias("rows")
    )
    hot_key_counts = key_counts.filter(F.col("rows") > rows_per_task).orderBy(
        F.desc("rows")
    )
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hashes = defaultdict(list)
    for key_hash, row_count in hot_key_counts.take(
        max(_MIN_HOT_KEY_LIMIT, HOT_KEYS_PER_TASK * num_partitions)
    ):
        # Round up to a power of two to keep the number of CASE branches small.
        num_salts = 2 ** math.ceil(math.log2(row_count / rows_per_task))
        hashes[min(num_salts, 4 * num_partitions)].append(key_hash)
    return HotKeys(hashes)


def join_spread(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run `facts.join(lookup, on, how)`, salting the hot keys of `facts` to avoid skew.

    A lookup within the session's broadcast threshold is broadcast and needs no salting. Otherwise
    hot keys are first detected in `facts` or, if that is expensive to compute, in the upstream
    table passed as `keys_like`. The salt is derived from the `spread_by` columns, which should
    vary within a key. If set, `tasks` overrides Spark's partition count for a shuffle join.
    """
    _validate_join(facts, lookup, on, how)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    hot_keys = find_hot_keys(facts if keys_like is None else keys_like, on)
    salted_df = hot_keys.salt(facts, on, spread_by)
    if tasks:
        salted_df = salted_df.repartition(tasks, *hot_keys.join_columns(on))
    return salted_df.join(
        hot_keys.copy(lookup, on), hot_keys.join_columns(on), how
    ).drop(_SALT_COLUMN)


def join_with_fan_out(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    fan_out: int,
) -> DataFrame:
    """Run a salted inner join in which each fact row matches about `fan_out` rows or more.

    Spark sizes tasks by their input rather than their output, so the partition count is fixed.
    """
    _validate_join(facts, lookup, on, "inner")
    hot_keys = find_hot_keys(facts, on, fan_out)
    salted_df = hot_keys.deal(facts, on, spread_by)
    return salted_df.join(
        hot_keys.copy(lookup, on).hint("merge"), hot_keys.join_columns(on)
    ).drop(_SALT_COLUMN)


class SaltedTable:
    """A fact table that is salted, repartitioned and cached once for reuse in iterative joins.

    Use it as a context manager, and materialise the loop's result before exiting. Cached blocks
    lost with an executor are recomputed from `facts`.
    """

    def __init__(
        self, facts: DataFrame, on: Sequence[str], *, spread_by: Sequence[str]
    ):
        self._on = on
        self._hot = find_hot_keys(facts, on)
        self._facts = self._hot.deal(facts, on, spread_by)

    def __enter__(self) -> Self:
        # Spark only uses a cached table's partitioning once the cache is materialised.
        self._facts.persist().count()
        return self

    def __exit__(self, *_) -> None:
        self._facts.unpersist()

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the facts to a lookup with one row per key. Only the lookup is shuffled."""
        _validate_join(self._facts, lookup, self._on, how)
        salted_lookup = self._hot.copy(lookup, self._on).hint("shuffle_hash")
        return self._facts.join(
            salted_lookup, self._hot.join_columns(self._on), how
        ).drop(_SALT_COLUMN)


def join_with_suffixes(
    facts: DataFrame,
    lookup: DataFrame,
    join_key: str,
    suffixes: tuple[str, str],
    *,
    spread_by: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner `join_spread`, adding each side's suffix to overlapping non-key columns.

    With `match_nulls`, the join is null-safe: null keys match each other.
    """
    overlapping_cols = (set(facts.columns) & set(lookup.columns)) - {join_key}
    facts_renames, lookup_renames = (
        {name: name + suffix for name in overlapping_cols} for suffix in suffixes
    )
    renamed_dfs = [
        facts.withColumnsRenamed(facts_renames),
        lookup.withColumnsRenamed(lookup_renames),
    ]
    spread_by = [facts_renames.get(name, name) for name in spread_by]
    if not match_nulls:
        return join_spread(*renamed_dfs, [join_key], spread_by=spread_by)
    # Wrap the key in a struct: structs containing null compare equal, unlike bare nulls.
    wrapped_dfs = [df.withColumn(join_key, F.struct(join_key)) for df in renamed_dfs]
    return join_spread(*wrapped_dfs, [join_key], spread_by=spread_by).withColumn(
        join_key, F.col(join_key)[join_key]
    )


def _validate_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> None:
    if how not in _JOIN_TYPES:
        raise ValueError(f"A spread join must be one of {_JOIN_TYPES}, not {how!r}")
    facts_types = dict(facts.dtypes)
    lookup_types = dict(lookup.dtypes)
    for key in on:
        # Equal values of different types hash differently, and would be salted on one side only.
        if facts_types[key] != lookup_types[key]:
            raise ValueError(
                f"Join key {key} is {facts_types[key]} and {lookup_types[key]}"
            )
