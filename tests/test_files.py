"""Tests for reading raw files. All malformed inputs are synthetic."""

import csv
import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from reelforge.sources.tables import METADATA_COLUMNS, RATING_LINES
from tests.support import assert_rows, create_df


def create_files_df(spark, file_contents):
    return create_df(spark, enumerate(file_contents), "file_no long, file_text string")


def write_files(folder, file_contents):
    for file_no, text in enumerate(file_contents):
        (folder / f"file_no={file_no}").mkdir()
        (folder / f"file_no={file_no}" / "a file").write_bytes(text.encode())
    return str(folder)


@pytest.fixture(
    params=[("maxPartitionBytes", "300"), ("minPartitionNum", "24")], ids=str
)
def in_splits(configure, request):
    """Force file splitting, by either capping partition size or raising minimum parallelism."""
    setting, value = request.param
    configure(
        {f"spark.sql.files.{setting}": value, "spark.sql.files.openCostInBytes": "0"}
    )


def test_read_applies_declared_schema(spark, tmp_path):
    source_data = {
        "raw_line": ["a"],
        "extra": [1],
        "line_no": pa.array([7], pa.int32()),
        "received_at": [datetime(2025, 1, 1, tzinfo=UTC)],
    }
    pq.write_table(pa.table(source_data), RATING_LINES.path_in(tmp_path))
    df = RATING_LINES.read(spark, tmp_path)
    assert df.dtypes == list(RATING_LINES.types.items())
    assert_rows(df, [(7, datetime(2025, 1, 1), "a")])
