"""Tests that token IDs match the tokenizer's output and round-trip through Arrow stream files."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from reelforge.errors import TargetError
from reelforge.llm.token_files import TokenShard, read_token_files, write_token_files
from reelforge.llm.tokens import Encoder, get_tokenizer_path
from tests.llm.support import (
    create_documents_df,
    generate_overlapping_documents,
    texts_by_id,
    generate_vocabulary,
)

ROWS = generate_overlapping_documents(0, 40, generate_vocabulary(300))


def encode_all(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write token files in small batches.

    Returns the output directory, the manifest and the expected token IDs per document.
    """
    folder = tmp_path_factory.mktemp("token files")
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    manifest = write_token_files(
        create_documents_df(spark, ROWS),
        str(folder),
        tokenizer_path,
        end_id=0,
        sequence_length=50,
        sequences_per_batch=3,
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts_by_id(ROWS).items()
    }
    return folder, sorted(manifest.collect()), expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    # Build synthetic texts from the characters most likely to cause tokenization differences.
    fragments = [*"aZéÉß×.,!'1 \n\t\x1c\x85\xa0 ᠎   　́Σİ😀", "'s", "  "]
    fragments += ["<|endoftext|>", "the"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(5_000)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]
    encoder = Encoder(
        Path(get_tokenizer_path(name)).read_text(encoding="utf-8"), end_id=1
    )
    assert encode_all(encoder, texts) == expected
    assert encode_all(encoder, texts[::-1]) == expected[::-1]


def test_encodes_full_text_when_tokenizer_merges_across_words():
    vocabulary = {"a": 0, " ": 1, "a ": 2}
    encoder = Encoder(
        Tokenizer(models.BPE(vocabulary, [("a", " ")])).to_str(), end_id=70_000
    )
    assert encode_all(encoder, ["a a"]) == [[2, 0, 70_000]]


def test_round_trip_preserves_document_order_and_token_ids(spark, written):
    folder, _, expected = written
    rows = sorted(read_token_files(spark, str(folder)).collect())
    assert [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows] == [
        *expected.items()
    ]
    lengths = [len(ids) for ids in expected.values()]
    assert [row.n_tokens for row in rows] == lengths
    assert [row.start for row in rows] == [0, *np.cumsum(lengths)[:-1]]


def test_standard_arrow_reader_recovers_all_token_ids_using_mask(written):
    folder, manifest, expected = written
    actual = []
    for shard in manifest:
        table = pa.ipc.open_stream(
            (folder / "shards" / shard.file).read_bytes()
        ).read_all()
        assert table.schema.types == [
            pa.list_(pa.uint16(), 50),
            pa.list_(pa.bool_(), 50),
        ]
        ids, mask = (np.array(column.to_pylist()) for column in table.columns)
        assert mask[:-1].all() and shard.first_token == len(actual)
        actual += ids[mask].tolist()
    assert len(manifest) > 1
    assert actual == [token for ids in expected.values() for token in ids]


def test_random_access_to_sequences_is_zero_copy(written):
    folder, manifest, expected = written
    tokens = [token for ids in expected.values() for token in ids][
        : manifest[0].n_tokens
    ]
    with TokenShard(str(folder / "shards" / manifest[0].file)) as shard:
        for i in reversed(range(-(-len(tokens) // 50))):
            allocated = pa.total_allocated_bytes()
            ids, mask = shard.sequence(i)
            assert pa.total_allocated_bytes() <= allocated and not ids.flags.owndata
            assert ids[mask.to_pylist()].tolist() == tokens[50 * i : 50 * i + 50]


def test_read_ignores_orphan_files_and_write_rejects_existing_output(spark, written):
    folder, _, expected = written
    # Simulate a partial file left by a task whose executor was lost.
    (folder / "shards" / "000000-lost.arrows").write_bytes(b"cut off")
    assert read_token_files(spark, str(folder)).count() == len(expected)
    with pytest.raises(TargetError):
        write_token_files(
            create_documents_df(spark, ROWS), str(folder), "unused.json", end_id=0
        )
