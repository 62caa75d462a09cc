"""Tests that exact queries match pure-Python reference digests on a sample corpus."""

import struct
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from reelforge.llm import queries
from reelforge.llm.corpus import DOCUMENTS, EMBEDDINGS
from reelforge.llm.neighbours import PermutationIndex
from reelforge.llm.tokens import get_tokenizer_path
from tests.llm import test_simhash, test_substring_dedup, test_suffix_dedup
from tests.support import assert_rows


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    return sorted(DOCUMENTS.read(spark, sample_dir).select("doc_id", "text").collect())


def encode_rows(rows, tokenizer_name, end_id):
    encode = Tokenizer.from_file(get_tokenizer_path(tokenizer_name)).encode
    return {
        doc_id: [*encode(text, add_special_tokens=False).ids, end_id]
        for doc_id, text in rows
    }


def checksum(token_ids):
    return crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def test_repeated_bytes(spark, sample_dir, rows):
    expected = [
        (*counts, len(spans), sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in test_suffix_dedup.brute_force(
            rows, 200
        ).values()
    ]
    assert_rows(queries.repeated_bytes(spark, sample_dir), expected)


def test_repeated_words(spark, sample_dir, rows):
    expected = [
        (doc_id, *counts, sha256(" ".join(kept_words).encode()).hexdigest())
        for doc_id, (*counts, _, kept_words) in test_substring_dedup.brute_force_dedup(
            rows, 20
        ).items()
    ]
    assert_rows(queries.repeated_words(spark, sample_dir), expected)


def test_near_duplicates(spark, sample_dir, rows):
    fingerprints = {doc_id: test_simhash.fingerprint(text) for doc_id, text in rows}
    components = test_simhash.find_component_representatives(fingerprints, 4)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows(queries.near_duplicates(spark, sample_dir), expected)


def test_stored_token_ids(spark, sample_dir, rows):
    expected, start = [], 0
    for doc_id, token_ids in encode_rows(rows, "byte_bpe_50k.json", 0).items():
        expected.append((doc_id, start, len(token_ids), checksum(token_ids)))
        start += len(token_ids)
    assert_rows(queries.stored_token_ids(spark, sample_dir), expected)


def test_packed_sequences(spark, sample_dir, rows):
    ids_by_doc = encode_rows(rows, "word_bpe_49k.json", 1)
    chunks = queries.packed_sequences(spark, sample_dir).collect()
    total_tokens = sum(map(len, ids_by_doc.values()))
    for chunk in chunks:
        assert chunk.ids_crc32 == checksum(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert total_tokens > 0.98 * 2048 * len({chunk.sequence_id for chunk in chunks})


def test_nearest_embeddings(spark, sample_dir):
    vectors = EMBEDDINGS.read(spark, sample_dir)
    expected = PermutationIndex.build(vectors).search_exactly(
        vectors.filter("vec_id % 20 = 0")
    )
    actual, expected = (
        set(result.drop("rank").collect())
        for result in (queries.nearest_embeddings(spark, sample_dir), expected)
    )
    assert (
        len(actual) == len(expected)
        and len(actual & expected) >= 0.9 * len(expected) > 0
    )
