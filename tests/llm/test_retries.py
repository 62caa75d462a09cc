"""Tests that results are unchanged when tasks fail midway and retry, e.g. after executor loss."""

import pytest
from pyspark import TaskContext

from reelforge.llm import tasks
from reelforge.llm.simhash import near_duplicate_classes
from reelforge.llm.suffix_dedup import remove_repeated_bytes
from reelforge.llm.token_files import read_token_files, write_token_files
from reelforge.llm.tokens import get_tokenizer_path
from reelforge.sinks.scratch import new_scratch_path
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_overlapping_documents,
    generate_vocabulary,
)


def token_round_trip(docs):
    folder = new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, folder, get_tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_files(docs.sparkSession, folder)


def dedup_in_small_buckets(docs):
    return remove_repeated_bytes(docs, bucket_suffixes=100)


def fail_first_attempts(monkeypatch, marker_path):
    """Patch `map_partitions` to fail partition 0's first attempt after its first output batch.

    Touches `marker_path` when a failure is injected.
    """
    original_map_partitions = tasks.map_partitions

    def flaky_map_partitions(df, partition_fn, schema):
        def fail_once(batches):
            context = TaskContext.get()
            for columns in partition_fn(batches):
                yield columns
                if context.partitionId() == context.attemptNumber() == 0:
                    marker_path.touch()
                    raise OSError("a failure made up for the test")

        return original_map_partitions(df, fail_once, schema)

    monkeypatch.setattr(tasks, "map_partitions", flaky_map_partitions)


@pytest.mark.parametrize(
    "job", [token_round_trip, dedup_in_small_buckets, near_duplicate_classes]
)
def test_task_retries_are_idempotent(spark, monkeypatch, tmp_path, job):
    docs = create_documents_df(
        spark,
        generate_overlapping_documents(0, 40, generate_vocabulary(300)),
        partitions=2,
    )
    expected = collect_by_id(job(docs))
    fail_first_attempts(monkeypatch, tmp_path / "failed")
    assert collect_by_id(job(docs)) == expected
    assert (tmp_path / "failed").exists()
