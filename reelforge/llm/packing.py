"""Pack related documents into the same training sequence using BM25 retrieval.

One pass computes corpus-wide term statistics, and a second sizes the shards. Documents are then
partitioned into equal-sized shards by their top TF-IDF term, which tends to co-locate similar
documents. Within each shard, a seed document queries an inverted index, and its top-scoring unused
neighbours fill its window. The neighbour that overflows is split, and its remainder seeds the next
window.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reelforge.llm import arrays, tasks, tokens, words
from reelforge.llm.corpus import estimate_corpus_bytes, select_texts

# Words are hashed to terms of this many bits, which limits the broadcast statistics to 16 MB.
# The remaining bits of a 32-bit posting hold the term frequency, capped well past BM25 saturation.
TERM_BITS = 20
_COUNT_BITS = 32 - TERM_BITS
_MAX_COUNT = 2**_COUNT_BITS - 1
# Per-task statistics are aggregated in slices; the number of slices scales with the input size.
_INPUT_BYTES_PER_SLICE = 2**24
_MAX_SLICES = 4_096

# Standard BM25 parameters: term frequency saturation and document length normalisation.
K1, B = 1.2, 0.75
# A posting list covering more than 1/N of a shard's documents is stored as a dense weight row.
_DENSE_THRESHOLD_DIVISOR = 16


def pack_by_retrieval(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Split each document's token ids into chunks and pack them into sequences of `window` tokens.

    Returns one row per chunk: `doc_id`, `start` in the document, `length`, `ids` (little-endian
    32-bit integers), `doc_tokens`, `sequence_id` and `offset` in the sequence. Each shard holds
    about `shard_bytes` of text, and only its last sequence can be short. Sequence ids are unique
    but not consecutive. A seed document's query consists of all its distinct terms.

    `end_id` is appended to each document, so a null or empty text yields just that token. On ties,
    or when a seed has no neighbour, the smallest unused `doc_id` is chosen. Rows with a null
    `doc_id` are dropped, the rest are deduplicated by `doc_id`, and empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    statistics = compute_corpus_statistics(texts)
    broadcast_statistics = spark.sparkContext.broadcast(statistics)
    encode_and_route = partial(
        _encode_and_route,
        statistics=broadcast_statistics,
        tokenizer=tokens.broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        shard_bytes=shard_bytes,
    )
    schema = "shard int, doc_id long, doc_tokens long, ids binary, postings binary"
    return tasks.map_shards(
        tasks.map_batches(texts, encode_and_route, schema),
        tasks.compute_partition_count(statistics.bytes_before[-1], shard_bytes),
        partial(_pack_shard, statistics=broadcast_statistics, window=window),
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )


@dataclass(frozen=True)
class CorpusStatistics:
    """Per-term `idf`, routing weight (`pull`) and cumulative bytes routed by lower term ids.

    The routing weight is the IDF, or 0 for a term that occurs in only one document, since such a
    term cannot retrieve a neighbour.
    """

    idf: np.ndarray
    pull: np.ndarray
    bytes_before: np.ndarray
    mean_words: float


def compute_corpus_statistics(texts: DataFrame) -> CorpusStatistics:
    """Compute document frequencies, then the total document bytes routed by each term."""
    n_slices = min(
        tasks.compute_partition_count(
            estimate_corpus_bytes(texts), _INPUT_BYTES_PER_SLICE
        ),
        _MAX_SLICES,
    )
    counts = _aggregate_counts(
        texts, _accumulate_document_frequencies, 2**TERM_BITS + 2, n_slices
    )
    doc_freqs, (n_documents, n_words) = counts[:-2], counts[-2:]
    idf = np.log1p((n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(
        np.float32
    )
    routing_weights = idf * (doc_freqs > 1)
    routed_bytes = _aggregate_counts(
        texts,
        partial(_accumulate_routed_bytes, pull=routing_weights),
        2**TERM_BITS,
        n_slices,
    )
    mean_words = max(n_words, 1) / max(n_documents, 1)
    return CorpusStatistics(
        idf, routing_weights, arrays.offsets_of(routed_bytes), mean_words
    )


class Bm25Index:
    """Inverted index over one shard, built from each document's terms and term frequencies.

    Posting lists for frequent terms are stored as dense rows, which are much faster to sum than
    sparse postings. They use at most `_DENSE_THRESHOLD_DIVISOR` elements per posting.
    """

    def __init__(
        self,
        terms: np.ndarray,
        counts: np.ndarray,
        offsets: np.ndarray,
        statistics: CorpusStatistics,
    ):
        self._size = len(offsets) - 1
        self._offsets = offsets
        doc_indices = arrays.offsets_to_row_indices(offsets).astype(np.int32)
        length_norm = K1 * (
            1 - B + B * arrays.row_sums(counts, offsets) / statistics.mean_words
        )
        counts = counts.astype(np.float32)
        saturated_tf = (
            counts * (K1 + 1) / (counts + length_norm.astype(np.float32)[doc_indices])
        )
        self._terms = terms
        weights = statistics.idf[terms] * saturated_tf

        self._list_sizes = np.bincount(terms, minlength=len(statistics.idf)).astype(
            np.int32
        )
        frequent_terms = np.flatnonzero(
            self._list_sizes > self._size // _DENSE_THRESHOLD_DIVISOR
        )
        term_to_row = np.full(len(statistics.idf), -1, np.int32)
        term_to_row[frequent_terms], self._list_sizes[frequent_terms] = (
            np.arange(len(frequent_terms)),
            0,
        )
        self._rows = term_to_row[terms]
        dense = np.flatnonzero(self._rows >= 0)
        sparse = np.flatnonzero(self._rows < 0)
        self._dense = np.zeros((len(frequent_terms), self._size), np.float32)
        self._dense[self._rows[dense], doc_indices[dense]] = weights[dense]

        sort_indices = np.sort((terms[sparse].astype(np.int64) << 32) | sparse) & (
            2**32 - 1
        )
        self._documents = doc_indices[sort_indices]
        self._weights = weights[sort_indices]
        self._list_starts = arrays.offsets_of(self._list_sizes)

    def scores(self, seed_idx: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's terms as the query."""
        seed_slice = slice(self._offsets[seed_idx], self._offsets[seed_idx + 1])
        query = self._terms[seed_slice]
        dense_rows = self._rows[seed_slice]
        postings = arrays.concat_ranges(
            self._list_starts.take(query), self._list_sizes.take(query)
        )
        sparse_scores = np.bincount(
            self._documents.take(postings), self._weights.take(postings), self._size
        )
        return sparse_scores + self._dense.take(
            dense_rows[dense_rows >= 0], axis=0
        ).sum(axis=0)


def compute_packing_order(
    index: Bm25Index, doc_lengths: list[int], window: int
) -> list[int]:
    """Return the greedy order in which to pack documents into consecutive windows."""
    order = []
    window_offset = 0
    used_mask = np.zeros(len(doc_lengths))
    scores = used_mask.copy()
    for _ in doc_lengths:
        doc_idx = int(scores.argmax())
        order.append(doc_idx)
        used_mask[doc_idx] = scores[doc_idx] = -np.inf
        starts_window = (
            window_offset == 0 or window_offset + doc_lengths[doc_idx] > window
        )
        window_offset = (window_offset + doc_lengths[doc_idx]) % window
        if starts_window:
            scores = index.scores(doc_idx) + used_mask
    return order


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms (ignoring ASCII case), their counts and row offsets."""
    text_words = words.split_at_punctuation(pc.ascii_lower(texts))
    return words.count_terms(text_words.hashes(), text_words.offsets, TERM_BITS)


def select_routing_terms(
    terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray, pull: np.ndarray
) -> np.ndarray:
    """Return each text's top term by sublinear term frequency times routing weight (`pull`).

    Ties are broken by the lowest term id. A text with no terms gets term 0.
    """
    weights = (1 + np.log(counts)).astype(np.float32) * pull[terms]
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    max_weights = np.repeat(np.maximum.reduceat(weights, starts), sizes[sizes > 0])
    max_indices = np.flatnonzero(weights == max_weights)
    routing_terms = np.zeros(len(sizes), np.int64)
    routing_terms[sizes > 0] = terms[max_indices[np.searchsorted(max_indices, starts)]]
    return routing_terms


def _accumulate_document_frequencies(table: np.ndarray, texts: pa.Array) -> None:
    """Add document frequencies to `table`, with document and word totals in the last two slots."""
    terms, counts, _ = term_counts(texts)
    np.add.at(table, terms, 1)
    table[-2:] += len(texts), counts.sum()


def _accumulate_routed_bytes(
    table: np.ndarray, texts: pa.Array, pull: np.ndarray
) -> None:
    """Add each text's size in bytes, including row overhead, to its routing term's total."""
    row_overhead = 32
    row_bytes = np.diff(arrays.unpack_binary(texts)[1]) + row_overhead
    np.add.at(table, select_routing_terms(*term_counts(texts), pull), row_bytes)


def _aggregate_counts(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    table_size: int,
    n_slices: int,
) -> np.ndarray:
    """Build a fixed-size count table per partition with `accumulate`, then sum them by slice."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        table = np.zeros(table_size, np.int64)
        for batch in tasks.split_batches(batches):
            accumulate(table, batch["text"])
        if table.any():
            yield np.arange(n_slices), [
                part.tobytes() for part in np.array_split(table, n_slices)
            ]

    schema = "slice int, counts binary"
    partial_counts = tasks.map_partitions(texts.select("text"), count_partition, schema)
    counts_by_slice = partial_counts.repartitionById(n_slices, "slice")
    totals = tasks.map_partitions(counts_by_slice, _sum_slices, schema)
    slices = np.array_split(np.zeros(table_size, np.int64), n_slices)
    for slice_id, counts in totals.collect():
        slices[slice_id] += np.frombuffer(counts, np.int64)
    return np.concatenate(slices)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    totals = {}
    for batch in batches:
        for slice_id, counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
    yield list(totals), [counts.tobytes() for counts in totals.values()]


def _encode_and_route(
    batch: pa.RecordBatch,
    statistics: Broadcast,
    tokenizer: Broadcast,
    end_id: int,
    shard_bytes: int,
) -> tasks.Columns:
    """Encode each document's token ids and postings, and assign it to a shard.

    Documents that share a routing term are spread by id hash over the shards their bytes span.
    """
    token_ids, token_offsets = tokens.encoder_for(tokenizer.value, end_id).encode(
        batch["text"]
    )
    terms, counts, offsets = term_counts(batch["text"])
    postings = ((terms << _COUNT_BITS) | np.minimum(counts, _MAX_COUNT)).astype(
        np.uint32
    )

    routing_terms = select_routing_terms(terms, counts, offsets, statistics.value.pull)
    byte_starts, byte_stops = (
        statistics.value.bytes_before[routing_terms + step] for step in (0, 1)
    )
    id_hashes = (arrays.mix(batch["doc_id"].to_numpy().view(np.uint64)) >> 1).view(
        np.int64
    )
    shard_ids = (byte_starts + id_hashes % (byte_stops - byte_starts)) // shard_bytes
    binary_columns = arrays.pack_binary(token_ids, token_offsets), arrays.pack_binary(
        postings, offsets
    )
    return shard_ids, batch["doc_id"], np.diff(token_offsets), *binary_columns


def _pack_shard(
    shard: pa.RecordBatch, statistics: Broadcast, window: int
) -> tasks.Columns:
    sort_indices = pc.sort_indices(shard["doc_id"])
    postings, offsets = arrays.unpack_binary(
        shard["postings"].take(sort_indices), np.uint32
    )
    index = Bm25Index(
        postings >> _COUNT_BITS, postings & _MAX_COUNT, offsets, statistics.value
    )
    order = compute_packing_order(
        index, shard["doc_tokens"].take(sort_indices).to_pylist(), window
    )
    ordered_docs = shard.drop_columns("postings").take(sort_indices.take(order))

    doc_tokens = ordered_docs["doc_tokens"].to_numpy()
    doc_offsets = arrays.offsets_of(doc_tokens)
    id_bytes, _ = arrays.unpack_binary(ordered_docs["ids"])
    token_ids = id_bytes.view(f"u{len(id_bytes) // doc_offsets[-1]}").astype("<u4")
    chunk_offsets = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], window))
    doc_indices = np.searchsorted(doc_offsets, chunk_offsets[:-1], side="right") - 1
    sequence_indices, sequence_offsets = np.divmod(chunk_offsets[:-1], window)
    return (
        ordered_docs["doc_id"].take(doc_indices),
        chunk_offsets[:-1] - doc_offsets[doc_indices],
        np.diff(chunk_offsets),
        arrays.pack_binary(token_ids, chunk_offsets),
        doc_tokens[doc_indices],
        (shard["shard"][0].as_py() << 32) + sequence_indices,
        sequence_offsets,
    )
