"""Tests that the task count scales with the actual corpus size, regardless of the data source."""

import pytest

from reelforge.llm.corpus import estimate_corpus_bytes
from reelforge.llm.token_files import write_token_files
from reelforge.llm.tokens import get_tokenizer_path
from reelforge.session import estimate_size_bytes
from reelforge.sinks.scratch import stage
from tests.llm.support import DOCUMENT_SCHEMA, create_documents_df

ROWS = [(doc_id, "ten bytes.") for doc_id in range(300)]


@pytest.fixture
def stored(spark):
    return stage(create_documents_df(spark, ROWS), "documents")


def test_size_estimate_uses_file_size_for_scans_and_text_size_for_joins(spark, stored):
    joined = stored.join(stored.select("doc_id"), "doc_id")
    assert estimate_corpus_bytes(stored) == estimate_size_bytes(stored)
    assert estimate_corpus_bytes(joined) == 3_000 < estimate_size_bytes(joined) / 100
    assert estimate_corpus_bytes(create_documents_df(spark, [(1, None)])) == 0


def test_local_dataframe_does_not_write_one_token_file_per_row(spark, tmp_path):
    docs = spark.createDataFrame(ROWS, DOCUMENT_SCHEMA)
    tokenizer_name = "byte_bpe_50k.json"
    manifest = write_token_files(
        docs, str(tmp_path), get_tokenizer_path(tokenizer_name), end_id=0
    )
    assert manifest.count() <= spark.sparkContext.defaultParallelism
