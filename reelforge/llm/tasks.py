"""Helpers to run vectorised code on bounded Arrow batches in Spark and materialise the results."""

import io
import math
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelforge.llm import arrays
from reelforge.session import get_shuffle_partitions
from reelforge.sinks import filesystem
from reelforge.sinks.scratch import new_scratch_path

# The columns of an output batch, in schema order.
Columns = Sequence[np.ndarray | pa.Array | list]

# Batches of about this size keep intermediate arrays in the CPU cache.
BATCH_BYTES = 2**20
_MIN_ROW_BYTES = 256

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library = weakref.WeakSet()


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `work` to the batches of each partition."""
    make_batch = _prepare_batch_factory(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _reuse_freed_memory(TaskContext.get().stageId())
        return map(make_batch, work(batches))

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply `work` to batches of whole rows with about `batch_bytes` in the column `sized_by`."""
    return map_partitions(
        df,
        lambda batches: map(work, split_batches(batches, sized_by, batch_bytes)),
        schema,
    )


def map_shards(
    df: DataFrame, n_shards: int, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `work` to each `shard` (an int below `n_shards`), balancing shards across tasks."""
    make_batch = _prepare_batch_factory(df.sparkSession, schema)

    def process_shard(table: pa.Table) -> pa.Table:
        _reuse_freed_memory(TaskContext.get().stageId())
        return pa.Table.from_batches(
            [make_batch(work(pa.concat_batches(table.to_batches())))]
        )

    partitioned_df = df.repartitionById(
        compute_task_count(df.sparkSession, n_shards), F.col("shard")
    )
    return partitioned_df.groupBy("shard").applyInArrow(process_shard, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch],
    sized_by: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries. Each slice exceeds `batch_bytes` by at most one row."""
    for batch in batches:
        sizes = np.maximum(
            np.diff(arrays.unpack_binary(batch[sized_by])[1]), _MIN_ROW_BYTES
        )
        for start, stop in pairwise(
            arrays.run_offsets((sizes.cumsum() - sizes) // batch_bytes)
        ):
            yield batch.slice(start, stop - start)


def compute_partition_count(total: int, partition_size: int) -> int:
    """Return the number of partitions needed for `total` items, with a minimum of one."""
    return max(1, math.ceil(total / partition_size))


def compute_task_count(spark: SparkSession, parts: int) -> int:
    """Return `parts`, capped at four times the session's shuffle partition count."""
    return min(parts, 4 * get_shuffle_partitions(spark))


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as a table in the shared scratch directory and return that table."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table and return it, cleaning up shuffle files immediately.

    Shuffle files are about as large as the corpus and otherwise remain until garbage collection.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def _prepare_batch_factory(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Prepare the executors and return a function that builds record batches with `schema`.

    Unless the session sets its own limit, Arrow input batches are capped at 4 MB instead of 64 MB.
    """
    _distribute_library(spark)
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF, spark.conf.get(_ARROW_BATCH_BYTES_CONF, str(4_000_000))
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        list(columns), names=arrow_schema.names
    ).cast(arrow_schema)


@lru_cache(maxsize=1)
def _reuse_freed_memory(_stage: int) -> None:
    """Make the worker reuse memory across batches to avoid repeated page faults.

    The libc allocator retains free memory in proportion to the largest block freed so far, up to
    32 MB. Unused memory from earlier stages is released once per stage.
    """
    np.empty(31 * 2**20, np.uint8)
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def _distribute_library(spark: SparkSession) -> None:
    """Ship this library to executors once per SparkContext, so it need not be installed there."""
    package_dir = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that Spark already distributed.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    filesystem.write_new_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)
