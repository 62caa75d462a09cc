"""Helpers for SparkSession setup, step execution and query plan inspection.

Jobs can run in any session. None of these settings affect results.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let loop iterations reuse generated code, so it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Avoid falling back to sort-based aggregation for sketches over a few hundred groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
}

_BYTES_PER_TASK = 2**20

# Config key and default for the number of rows a task sorts or aggregates in memory.
TASK_ROWS_SETTING = "spark.reelforge.taskRows"
TASK_ROWS = 1_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("reelforge").config(
        map=_DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so one with few tasks does not leave the cluster idle.

    Returns results in input order. If a step fails, its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The most that one task reads of a file: `spark.sql.files.maxPartitionBytes`."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on file sizes. Reads no data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_single_scan(df: DataFrame) -> bool:
    """Check whether `df` comes from a single file scan, so `estimate_size_bytes` is fairly accurate.

    Spark estimates a join as the product of its input sizes, and treats data created in Python as
    unbounded in size.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return leaves.size() == 1 and len(df._jdf.inputFiles()) > 0


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table's size is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark's estimate ignores the rows that `explode` adds, so stage such a table first.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_task_count_for_table(df: DataFrame) -> int:
    """Return a fixed task count for expensive work on `df`, capped at the shuffle partition count."""
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _BYTES_PER_TASK,
    )
    return min(num_tasks, get_shuffle_partitions(spark))


def get_task_count_for_rows(spark: SparkSession, rows: int) -> int:
    """Return a task count that fits `rows` within the per-task limit, ignoring shuffle partitions."""
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / rows_per_task))
