"""Parquet tables versioned by numbered commits, for upserts and streaming writes.

Each commit is a folder that becomes visible once it has a `_SUCCESS` marker. It writes only the
changed rows and never modifies an earlier commit. Retries are idempotent: an interrupted step
reruns with the same commit number, reads the table as it was `before` that number, and overwrites
its own folder. Concurrent writers are not supported.

Input columns are resolved by name: extra columns are dropped, and missing ones are set to null.
"""

import json
import operator
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelforge.errors import TargetError
from reelforge.functions.columns import quoted
from reelforge.operators.dedup import keep_last
from reelforge.session import cached
from reelforge.sinks import filesystem

# Session config key for the bucket count of a new keyed table. Defaults to one per core.
BUCKETS_SETTING = "spark.reelforge.tableBuckets"

# Maximum number of key range predicates to push down to a scan.
_MAX_PUSHDOWN_RANGES = 32


class _CommitFolders:
    """Base class that manages a table's numbered commit folders."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()

    def next_commit(self) -> int:
        """Return the last completed commit number plus one, or 0 for a new table."""
        return max(self._commits(before=None), default=-1) + 1

    def _folder(self, commit: int) -> str:
        return f"{self.path}/{commit:08d}"

    def _is_finished(self, commit: int) -> bool:
        return filesystem.exists(self.spark, f"{self._folder(commit)}/_SUCCESS")

    def _commits(self, before: int | None) -> list[int]:
        children = filesystem.list_folder(self.spark, self.path)
        names = [name for name in children if name[0].isdigit()]
        if not all(map(str.isdigit, names)):
            raise TargetError(f"{self.path} holds a table in another layout")
        commits = sorted(map(int, names))
        # Commits are sequential, so only the last one can be incomplete.
        if commits and not self._is_finished(commits[-1]):
            commits.pop()
        return [commit for commit in commits if before is None or commit < before]

    def _write(self, writer: DataFrameWriter, commit: int) -> None:
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.option("partitionOverwriteMode", "static").parquet(
            self._folder(commit), "overwrite"
        )

    def _finish(self, commit: int) -> None:
        filesystem.write_new_file(self.spark, f"{self._folder(commit)}/_SUCCESS", b"")


class AppendTable(_CommitFolders):
    """An append-only table."""

    def append(self, df: DataFrame, commit: int) -> DataFrame:
        """Append `df` as a single commit and read back the written rows."""
        self._write(df.to(self.schema).write, commit)
        self._finish(commit)
        return self.spark.read.schema(self.schema).parquet(self._folder(commit))

    def read(self, since: int = 0) -> DataFrame:
        """Read the rows of all commits numbered `since` or higher."""
        folders = [
            self._folder(commit) for commit in self._commits(None) if commit >= since
        ]
        return self.spark.read.schema(self.schema).parquet(*folders)


class _BucketLayout(NamedTuple):
    """The active commits of each bucket: its latest snapshot, followed by its deltas."""

    parts: list[list[int]]

    def only(self, buckets: Collection[int]) -> Self:
        return _BucketLayout(
            [commits * (bucket in buckets) for bucket, commits in enumerate(self.parts)]
        )


class KeyedTable(_CommitFolders):
    """A table with one row per key, using null-safe key equality.

    Rows are hash-bucketed on `bucket_by` (SQL expressions over the keys) and sorted by key within
    each bucket. A commit reads and writes only the affected buckets, compacting any that has
    reached `snapshot_every` parts into a snapshot. It lists all active parts in its `_layout.json`
    manifest. Parts not referenced by the two latest manifests can safely be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        bucket_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.bucket_by = list(bucket_by or keys)
        self._stored = (
            StructType([*self.schema]).add("_deleted", "boolean").add("_commit", "long")
        )

    @classmethod
    def started(
        cls,
        path: str,
        df: DataFrame,
        keys: Sequence[str],
        updates_df: DataFrame | None = None,
    ) -> Self:
        """Open the table at `path`, initialising it with `df` if it has no commits.

        The schema also includes any extra columns of `updates_df`, which represents future merges.
        """
        combined_df = (
            df
            if updates_df is None
            else df.unionByName(updates_df, allowMissingColumns=True)
        )
        table = cls(df.sparkSession, path, combined_df.schema, keys)
        if table.next_commit() == 0:
            table.upsert(df)
        return table

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to commit `before`."""
        return self._rows(self._layout(before))

    def matching(
        self, lookup_df: DataFrame, join_keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Return stored rows matching `lookup_df` on `join_keys`, which must determine the bucket.

        Only the buckets of `lookup_df` are scanned. If there are few, range filters on the leading
        key are also pushed down. `lookup_df` is read twice, so it should be cached or materialised.
        """
        layout = self._layout(before)
        leading_key = F.col(self.keys[0])
        if not any(layout.parts):
            return self._rows(layout)
        has_null = F.bool_or(reduce(operator.or_, map(F.isnull, join_keys))).alias(
            "has_null"
        )
        by_bucket = lookup_df.groupBy(self._bucket(layout))
        bucket_stats = by_bucket.agg(
            F.min(leading_key), F.max(leading_key), has_null
        ).collect()
        # Stored null keys matter only if `lookup_df` also has one, or the join uses a partial key.
        null_safe = set(join_keys) != set(self.keys) or any(
            stats.has_null for stats in bucket_stats
        )
        stored_df = self._rows(
            layout.only({bucket for bucket, *_ in bucket_stats}), null_safe
        )
        if len(bucket_stats) <= _MAX_PUSHDOWN_RANGES:
            range_filters = [
                leading_key.between(lower, upper) for _, lower, upper, _ in bucket_stats
            ]
            stored_df = stored_df.filter(
                reduce(operator.or_, range_filters, leading_key.isNull())
            )
        return _filter_by_join(stored_df, lookup_df, join_keys, "left_semi", null_safe)

    def upsert(self, df: DataFrame, commit: int | None = None) -> None:
        """Insert or replace rows by key. `df` must have one row per key."""
        self._commit(df.to(self.schema).withColumn("_deleted", F.lit(False)), commit)

    def insert_new(self, df: DataFrame, commit: int) -> DataFrame:
        """Insert and return the rows with new keys. Rows sharing a key must be exact duplicates."""
        with cached(df.to(self.schema).distinct()) as incoming_df:
            existing_df = self.matching(incoming_df, self.keys, commit)
            self.upsert(
                _filter_by_join(incoming_df, existing_df, self.keys, "left_anti"),
                commit,
            )
        written_df = self.spark.read.schema(self._stored).parquet(self._folder(commit))
        return written_df.filter(F.col("_commit") == commit).to(self.schema)

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        commit: int | None = None,
    ) -> None:
        """Merge `df` into the table. `combine` reduces stored and incoming rows to one per key."""
        commit = self.next_commit() if commit is None else commit
        reduced_df = combine(df.to(self.schema))
        if not any(self._layout(commit).parts):
            self.upsert(reduced_df, commit)
            return
        with cached(reduced_df) as new_df:
            self.upsert(
                combine(self.matching(new_df, self.keys, commit).unionByName(new_df)),
                commit,
            )

    def add(self, increments_df: DataFrame, commit: int | None = None) -> None:
        """Add `increments_df` to the totals and insert new keys. Non-key columns must be sums."""
        sums = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.keys
        ]
        self.merge(increments_df, lambda df: df.groupBy(*self.keys).agg(*sums), commit)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, commit: int | None = None
    ) -> None:
        """Replace the stored rows `old_df` with `new_df` using inserts, updates and deletes."""
        key = F.struct(*self.keys).alias("key")
        old_df, new_df = (
            df.to(self.schema).select(key, F.struct(*self.schema.names).alias(side))
            for side, df in (("old", old_df), ("new", new_df))
        )
        diff_df = old_df.join(new_df, "key", "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        changes_df = diff_df.selectExpr(
            "coalesce(new, old) AS row", "new IS NULL AS _deleted"
        )
        self._commit(changes_df.select("row.*", "_deleted"), commit)

    def _commit(self, changes_df: DataFrame, commit: int | None) -> None:
        commit = self.next_commit() if commit is None else commit
        layout = self._layout(commit)
        changes_df = changes_df.withColumn("_commit", F.lit(commit).cast("bigint"))
        part_counts = enumerate(map(len, layout.parts))
        to_compact = {
            bucket for bucket, count in part_counts if count >= self.snapshot_every
        }
        if not to_compact:
            self._write_buckets(changes_df, commit, layout)
            return
        with cached(changes_df):
            to_compact &= {
                row[0]
                for row in changes_df.select(self._bucket(layout)).distinct().collect()
            }
            unchanged_df = _filter_by_join(
                self._rows(layout.only(to_compact)), changes_df, self.keys, "left_anti"
            )
            retained_df = changes_df.filter(
                ~(F.col("_deleted") & self._bucket(layout).isin(*to_compact))
            )
            output_df = retained_df.unionByName(unchanged_df, allowMissingColumns=True)
            self._write_buckets(
                output_df,
                commit,
                layout.only(set(range(len(layout.parts))) - to_compact),
            )

    def _write_buckets(self, df: DataFrame, commit: int, layout: _BucketLayout) -> None:
        """Write `df` as the latest part of each affected bucket in `layout`."""
        bucketed_df = df.withColumn("_bucket", self._bucket(layout)).hint(
            "rebalance", "_bucket"
        )
        sorted_df = bucketed_df.sortWithinPartitions("_bucket", *self.keys)
        self._write(sorted_df.write.partitionBy("_bucket"), commit)
        written_folders = set(filesystem.list_folder(self.spark, self._folder(commit)))
        parts = [
            [*commits, commit] if f"_bucket={bucket}" in written_folders else commits
            for bucket, commits in enumerate(layout.parts)
        ]
        filesystem.write_new_file(
            self.spark, self._layout_file(commit), json.dumps(parts).encode()
        )
        self._finish(commit)

    def _bucket(self, layout: _BucketLayout) -> Column:
        return F.pmod(F.xxhash64(*map(F.expr, self.bucket_by)), len(layout.parts))

    def _layout_file(self, commit: int) -> str:
        return f"{self._folder(commit)}/_layout.json"

    def _layout(self, before: int | None) -> _BucketLayout:
        """Load the layout prior to commit `before`. Streaming commits avoid a directory listing."""
        previous_finished = before and self._is_finished(before - 1)
        if commits := [before - 1] if previous_finished else self._commits(before):
            layout_json = filesystem.read_small_file(
                self.spark, self._layout_file(commits[-1])
            )
            return _BucketLayout(json.loads(layout_json))
        cores = self.spark.sparkContext.defaultParallelism
        return _BucketLayout(
            [[]] * int(self.spark.conf.get(BUCKETS_SETTING, str(cores)))
        )

    def _rows(self, layout: _BucketLayout, null_safe: bool = True) -> DataFrame:
        """Read the active rows. Without `null_safe`, stale rows with null keys may be included."""

        def read_parts(part_slice: slice) -> DataFrame:
            paths = [
                f"{self._folder(commit)}/_bucket={bucket}"
                for bucket, commits in enumerate(layout.parts)
                for commit in commits[part_slice]
            ]
            return self.spark.read.schema(self._stored).parquet(*paths)

        snapshots_df = read_parts(slice(1)).to(self.schema)
        max_parts = max(map(len, layout.parts))
        if max_parts <= 1:
            return snapshots_df
        changes_df = read_parts(slice(1, None))
        if max_parts > 2:
            changes_df = keep_last(changes_df, self.keys, ["_commit"])
        unchanged_df = _filter_by_join(
            snapshots_df, changes_df, self.keys, "left_anti", null_safe
        )
        return unchanged_df.union(changes_df.filter("NOT _deleted").to(self.schema))


def open_feed_table(
    spark: SparkSession, path: str, schema: StructType | str
) -> KeyedTable:
    """Open a feed table keyed by `line_no`. About a million consecutive lines share a bucket."""
    return KeyedTable(spark, path, schema, ["line_no"], bucket_by=["line_no >> 20"])


def _filter_by_join(
    df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    null_safe: bool = True,
) -> DataFrame:
    """Filter `df` with a semi or anti join, using null-safe equality by default.

    Spark plans a null-safe join on expressions over the keys. This reshuffles an input that is
    already partitioned by the keys, and forces another shuffle for downstream operations on them.
    """
    keys_df = other_df.select(
        *[F.col(name).alias(f"_other_{name}") for name in join_keys]
    )
    equality_op = "<=>" if null_safe else "="
    conditions = [
        F.expr(f"{quoted(name)} {equality_op} {quoted(f'_other_{name}')}")
        for name in join_keys
    ]
    return df.join(keys_df, reduce(operator.and_, conditions), how)
