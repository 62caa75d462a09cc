"""Near-duplicate clustering with SimHash fingerprints and multi-index hashing.

Fingerprints are split into segments, each with its own hash table (Norouzi et al., 2012). Two
fingerprints within a small Hamming distance must nearly match in at least one segment. Each key
therefore probes a small Hamming ball around it, and candidates are verified on all 64 bits.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reelforge.llm import arrays, tasks, words
from reelforge.llm.corpus import select_texts
from reelforge.llm.forests import find_components, build_spanning_forests
from reelforge.operators.joins import join_spread

SEED = 42

# Row b contains the eight bits of byte b, least significant first.
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_COMPARISONS_PER_STEP = 2**20


def near_duplicate_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    block_size: int = 1_024,
) -> DataFrame:
    """Return each `doc_id`, its `fingerprint` and `component_id` (the minimum id in its cluster).

    Clusters are connected components of fingerprints within Hamming distance `max_distance`. Null
    texts and texts without words get fingerprint 0 and are clustered normally. Rows with a null
    `doc_id` are dropped, and a duplicate `doc_id` counts as one document. `segments` and
    `block_size` do not affect the result.
    """
    fingerprints_df = tasks.store(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct_df = tasks.store(distinct_df, "distinct-fingerprints")
    edges_df = link_fingerprints(distinct_df, max_distance, segments, block_size)

    components_df = find_components(edges_df).toDF("fingerprint", "component")
    members_df = distinct_df.join(components_df, "fingerprint", "left")
    members_df = members_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    members_df = tasks.store(members_df, "fingerprint-components")
    min_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters_df = join_spread(
        members_df, min_ids_df, ["component"], spread_by=["fingerprint"]
    )
    clusters_df = clusters_df.select("fingerprint", "component_id")
    return join_spread(
        fingerprints_df, clusters_df, ["fingerprint"], spread_by=["doc_id"]
    ).select("doc_id", "fingerprint", "component_id")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute a 64-bit `fingerprint` per `doc_id`: the bitwise majority of its shingles' XXH64.

    Shingles are word n-grams, ASCII-lowercased and joined by single spaces. Every occurrence
    counts, and a text with fewer than `shingle_words` words forms a single shingle.
    """
    fingerprint_fn = partial(_fingerprint_batch, shingle_words=shingle_words)
    return tasks.map_batches(
        select_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def link_fingerprints(
    distinct_df: DataFrame,
    max_distance: int,
    segments: int | None = None,
    block_size: int = 1_024,
) -> DataFrame:
    """Return edges (node, other) with the same connectivity as all pairs within `max_distance`.

    `distinct_df` should be materialised. The default segment length is about log2 of its row count,
    giving roughly one fingerprint per key. Hot keys are split into blocks of about `block_size`
    and distributed across tasks, which emit only spanning forests.
    """
    if segments is None:
        segments = max(2, round(64 / max(distinct_df.count(), 2).bit_length()))
    layout = _segment_layout(min(segments, max_distance + 1), max_distance)
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(_long_literal(mask)) for mask, _ in layout)
    )
    entries_df = distinct_df.select(
        "fingerprint", F.posexplode(keys).alias("segment", "key")
    )
    block_counts_df = entries_df.groupBy("segment", "key").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    hot_keys_df = tasks.store(
        block_counts_df.filter(F.col("blocks") > 1), "crowded-keys"
    )

    def add_block_counts(df: DataFrame, spread_by: str) -> DataFrame:
        joined_df = join_spread(
            df, hot_keys_df, ["segment", "key"], spread_by=[spread_by], how="left"
        )
        return joined_df.fillna(1, "blocks")

    block = F.pmod(F.xxhash64("fingerprint"), "blocks").alias("block")
    grouped = add_block_counts(entries_df, "fingerprint").groupBy(
        "segment", "key", block
    )
    index_df = tasks.store(
        grouped.agg(F.collect_list("fingerprint").alias("prints")), "segment-tables"
    )

    flip_masks = F.array(
        *(F.array(*(_long_literal(flip) for flip in flips)) for _, flips in layout)
    )
    probe_key = F.col("key").bitwiseXOR(F.col("flip"))
    # Probe only from the larger key so that each pair of keys is compared once.
    probes_df = (
        index_df.withColumn("flip", F.explode(flip_masks[F.col("segment")]))
        .filter(probe_key <= F.col("key"))
        .select("segment", probe_key.alias("key"), F.col("prints").alias("probing"))
        .transform(add_block_counts, "probing")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    # Most keys have a single fingerprint, so verify those pairs directly in the join.
    has_multiple_pairs = F.size("prints") + F.size("probing") > 2
    distance = F.bit_count(F.col("prints")[0].bitwiseXOR(F.col("probing")[0]))
    candidates_df = probes_df.join(index_df, ["segment", "key", "block"])
    return tasks.map_partitions(
        candidates_df.filter(
            has_multiple_pairs | distance.between(1, max_distance)
        ).select("probing", "prints"),
        lambda batches: build_spanning_forests(
            _find_close_pairs(batches, max_distance)
        ),
        "node long, other long",
    )


def _fingerprint_batch(batch: pa.RecordBatch, shingle_words: int) -> tasks.Columns:
    tokens = words.split_at_whitespace(pc.ascii_lower(batch["text"])).single_spaced()
    n_words = np.diff(tokens.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    doc_idx = np.repeat(np.arange(len(batch)), n_shingles)
    first_word = arrays.concat_ranges(tokens.offsets[:-1], n_shingles)
    last_word = np.minimum(first_word + shingle_words, tokens.offsets[doc_idx + 1]) - 1
    slices = map(
        slice,
        memoryview(tokens.starts[first_word]),
        memoryview(tokens.stops[last_word]),
    )
    shingles = map(tokens.data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_word)
    )

    bin_offsets = 256 * doc_idx
    n_bins = 256 * len(batch)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=n_bins).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return batch["doc_id"], np.packbits(bits, bitorder="little").view("<i8")


def _long_literal(bits: int) -> Column:
    """Return a signed bigint literal with the given 64-bit pattern."""
    return F.lit(bits - 2**64 * (bits >> 63)).cast("bigint")


def _segment_layout(segments: int, max_distance: int) -> list[tuple[int, list[int]]]:
    """Return each segment's bit mask and the XOR masks that enumerate its Hamming ball.

    The sum of (radius + 1) over all segments exceeds `max_distance`, so no close pair is missed.
    """
    layout = []
    for segment in range(segments):
        bits = [1 << bit for bit in range(segment, 64, segments)]
        radii = range(len(range(segment, max_distance + 1, segments)))
        flip_masks = [
            sum(flipped) for radius in radii for flipped in combinations(bits, radius)
        ]
        layout.append((sum(bits), flip_masks))
    return layout


def _find_close_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[np.ndarray]:
    """Compare each row's two blocks in bounded chunks and yield the pairs within `max_distance`."""
    for batch in batches:
        probes, probe_offsets = arrays.unpack_lists(batch["probing"])
        fingerprints, offsets = arrays.unpack_lists(batch["prints"])
        row_idx = arrays.offsets_to_row_indices(probe_offsets)
        pair_counts = np.diff(offsets)[row_idx]
        chunk_offsets = arrays.run_offsets(
            pair_counts.cumsum() // _COMPARISONS_PER_STEP
        )
        for chunk in map(slice, chunk_offsets[:-1], chunk_offsets[1:]):
            left = np.repeat(probes[chunk], pair_counts[chunk])
            right = fingerprints[
                arrays.concat_ranges(offsets[row_idx[chunk]], pair_counts[chunk])
            ]
            is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield np.stack([left[is_close], right[is_close]])
