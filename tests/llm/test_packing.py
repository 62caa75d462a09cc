"""Tests that packing preserves all tokens, fills sequences and groups related documents."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelforge.llm.packing import (
    K1,
    B,
    Bm25Index,
    compute_corpus_statistics,
    pack_by_retrieval,
    term_counts,
)
from reelforge.llm.tokens import get_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    generate_overlapping_documents,
    generate_text,
    texts_by_id,
    generate_vocabulary,
)


def run_packing(spark, rows, partitions=3, **options):
    docs = create_documents_df(spark, rows, partitions)
    chunks = pack_by_retrieval(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, **options
    )
    return sorted(chunks.collect())


def assemble_sequences(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def test_packs_each_token_once_and_fills_all_but_last_sequence_per_shard(spark):
    rows = generate_overlapping_documents(0, 60, generate_vocabulary(300))
    chunks = run_packing(spark, rows, window=256, shard_bytes=20_000)
    assert chunks == run_packing(
        spark, rows[::-1], partitions=1, window=256, shard_bytes=20_000
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    ids_by_doc = defaultdict(list)
    for chunk in chunks:
        assert (
            chunk.start == len(ids_by_doc[chunk.doc_id])
            and len(chunk.ids) == 4 * chunk.length > 0
        )
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert all(chunk.doc_tokens == len(ids_by_doc[chunk.doc_id]) for chunk in chunks)
    assert ids_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts_by_id(rows).items()
    }

    sequences = assemble_sequences(chunks)
    for sequence_id, sequence_chunks in sequences.items():
        ends = np.cumsum([chunk.length for chunk in sequence_chunks])
        assert [chunk.offset for chunk in sequence_chunks] == [0, *ends[:-1]]
        assert ends[-1] == 256 or (ends[-1] < 256 and sequence_id + 1 not in sequences)


def test_same_topic_documents_share_sequences(spark):
    rng = random.Random(0)
    words = generate_vocabulary(820)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 15, words[doc_id % 8 : 800 : 8])} {generate_text(rng, 10, words[800:])}",
        )
        for doc_id in range(400)
    ]
    sequences = assemble_sequences(run_packing(spark, rows, window=256)).values()
    is_single_topic = [
        len({chunk.doc_id % 8 for chunk in chunks}) == 1 for chunks in sequences
    ]
    assert np.mean(is_single_topic) > 0.8


def test_related_documents_are_colocated_with_many_shards(spark):
    rng = random.Random(0)
    words = generate_vocabulary(900)
    rows = [
        (
            doc_id,
            f"{generate_text(rng, 3, [words[doc_id // 2]])} {generate_text(rng, 25, words[300:])}",
        )
        for doc_id in range(600)
    ]
    chunks = run_packing(spark, rows, window=256, shard_bytes=4_000)
    shards = {chunk.doc_id: chunk.sequence_id >> 32 for chunk in chunks}
    assert len(set(shards.values())) > 30
    assert (
        np.mean([shards[doc_id] == shards[doc_id + 1] for doc_id in range(0, 600, 2)])
        > 0.8
    )


def test_duplicate_texts_do_not_skew_shards(spark):
    rows = [(doc_id, "the same made-up words again") for doc_id in range(2_000)]
    chunks = run_packing(spark, rows, shard_bytes=12_000)
    shard_sizes = Counter(chunk.sequence_id >> 32 for chunk in chunks)
    assert len(shard_sizes) == 10 and max(shard_sizes.values()) < 300


@pytest.mark.parametrize(("common_words", "rare_words"), [(40, 0), (150, 6), (0, 6)])
def test_scores_match_bm25_formula_over_all_terms(spark, common_words, rare_words):
    rng = random.Random(1)
    words = generate_vocabulary(160)
    texts = [
        f"{generate_text(rng, rng.randint(0, common_words), words[:60])} "
        f"{generate_text(rng, rng.randint(0, rare_words), words[60:])}"
        for _ in range(64)
    ]
    statistics = compute_corpus_statistics(
        create_documents_df(spark, list(enumerate(texts)))
    )
    index = Bm25Index(*term_counts(pa.array(texts)), statistics)

    term_freqs = [Counter(text.split()) for text in texts]
    mean_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    doc_freqs = Counter(word for tf in term_freqs for word in tf)

    def bm25_weight(word, tf):
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[word] + 0.5) / (doc_freqs[word] + 0.5)
        )
        length_norm = K1 * (1 - B + B * tf.total() / mean_length)
        return idf * tf[word] * (K1 + 1) / (tf[word] + length_norm)

    for query_id, query in enumerate(term_freqs):
        expected = [sum(bm25_weight(word, tf) for word in query) for tf in term_freqs]
        assert index.scores(query_id) == pytest.approx(expected, rel=1e-5)
