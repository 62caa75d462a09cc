"""Intermediate tables in the cluster's shared checkpoint folder.

A materialised table survives executor loss, truncates the lineage of iterative jobs, and gives
Spark accurate size statistics for choosing broadcast joins.
"""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reelforge.errors import TargetError
from reelforge.sinks import filesystem

_RUN_FOLDER = f"reelforge-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path inside this run's scratch folder."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as a scratch Parquet table and read it back."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_on_exit(spark: SparkSession) -> None:
    """Create this run's scratch folder and register it for deletion on application exit.

    Call this before the first job. Otherwise the folder is retained, including the output tables
    of jobs run without a target.
    """
    filesystem.make_temporary_folder(spark, _get_run_folder(spark))


def _get_run_folder(spark: SparkSession) -> str:
    """Return this run's path under the checkpoint folder, which is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise TargetError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/{_RUN_FOLDER}"
