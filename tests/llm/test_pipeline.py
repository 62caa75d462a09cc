"""Tests that pipeline stages apply in order and that every query handles empty tables."""

import inspect
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelforge.llm import corpus, queries
from reelforge.llm.tasks import store
from reelforge.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_id,
    create_documents_df,
    generate_text,
    texts_by_id,
    generate_vocabulary,
)
from tests.support import create_df

TABLES = (corpus.DOCUMENTS, corpus.LABELS, corpus.BENCHMARK, corpus.EMBEDDINGS)
QUERIES = [
    function
    for _, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "shard",
    "fingerprint",
    "starts",
    "emptied",
    "row",
    "count",
    "a.b",
)


def write_tables(spark, folder, **rows_by_table):
    for table in TABLES:
        schema = ", ".join(map(" ".join, table.types.items()))
        create_df(spark, rows_by_table.get(table.name, []), schema).write.parquet(
            table.path_in(folder)
        )
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Return a synthetic corpus path and expected texts. IDs >= 100 target specific stages."""
    rng = random.Random(0)
    words = generate_vocabulary(3_000)
    texts = {doc_id: generate_text(rng, 300, words) for doc_id in range(30)}
    benchmark_text = generate_text(rng, 30, words)
    unique_text = generate_text(rng, 200, words)
    texts |= {doc_id: "BUY!!! $$$ " * doc_id for doc_id in range(100, 110)}
    texts[200] = texts[1].replace(" ", "\n", 1)
    texts[300] = f"{unique_text} {' '.join(texts[2].split()[:60])}"
    texts[301] = " ".join(texts[3].split()[:150] + texts[4].split()[:150])
    texts[400] = f"{generate_text(rng, 270, words)} {benchmark_text}"
    rows = [*texts.items(), (5, texts[5]), (None, texts[6])]
    folder = write_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[(doc_id, text, None, "made up", len(text)) for doc_id, text in rows],
        labels=[
            (doc_id, int(doc_id < 100), 0) for doc_id in (*range(20), *range(100, 105))
        ],
        benchmark=[(1, benchmark_text)],
    )
    return folder, texts | {300: f"{unique_text} "}


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, planted):
    folder, texts = planted
    docs = corpus.DOCUMENTS.read(spark, folder)
    docs = docs.select(*(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS), "*")
    dropped_by_stage, remaining_ids = [], set(texts)
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = store(stage(spark, docs, folder), name)
        assert result.dtypes == docs.dtypes
        docs, rows = result, collect_by_id(result)
        dropped_by_stage.append(remaining_ids - rows.keys())
        remaining_ids = set(rows)
    assert dropped_by_stage == [set(range(100, 110)), {200}, {301}, {400}]
    for doc_id, row in rows.items():
        assert row == (
            *[7] * len(CONFLICTING_COLUMNS),
            doc_id,
            texts[doc_id],
            None,
            "made up",
            len(row.text),
        )


def test_end_to_end_run_packs_remaining_documents(spark, planted):
    folder, texts = planted
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    ids_by_doc = {}
    for chunk in sorted(corpus_pipeline.run(spark, folder).collect()):
        ids_by_doc.setdefault(chunk.doc_id, []).extend(np.frombuffer(chunk.ids, "<u4"))
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        for doc_id in (*range(30), 300)
    }


def test_operator_input_is_deduplicated_and_projected_to_id_and_text(spark):
    docs = create_documents_df(spark, EDGE_CASE_ROWS).select(
        "*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS)
    )
    assert dict(corpus.select_texts(docs).collect()) == texts_by_id(EDGE_CASE_ROWS)
    assert collect_by_id(corpus.deduplicate_by_key(docs))[9_004][:3] == (
        9_004,
        "the greater text",
        7,
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # The 0xff byte is deliberately invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, string(x'61ff62') AS text")
    assert corpus.select_texts(docs).collect() == [(1, "a\ufffdb")]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(spark, tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_all_null_columns_return_one_row_per_id(spark, tmp_path, query):
    rows = {
        table.name: [(key, *[None] * (len(table.types) - 1)) for key in (None, 1, 20)]
        for table in TABLES
    }
    actual = sorted(
        row[0] for row in query(spark, write_tables(spark, tmp_path, **rows)).collect()
    )
    assert actual == ([] if query is queries.nearest_embeddings else [1, 20])
