"""Byte-level substring deduplication using a distributed sparse suffix array.

Only suffixes that start at a passage's anchor (its `lead`, see `passages`) are sorted; each one
represents all windows around that anchor. They are range-partitioned by prefix, using sampled
boundaries, into buckets of equal size regardless of skew. Each bucket sorts its suffixes and their
preceding bytes with multikey quicksort, then finds duplicates from the longest common prefix (LCP)
of adjacent entries.

A window can have a duplicate in another bucket only if, from its anchor onward, it matches the
first or last suffix of its own bucket. Such windows are common at the start of heavily duplicated
passages, so they go through a second pass with their bytes reversed. The few that remain on a
boundary are compared across buckets individually.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelforge.llm import arrays, passages, tasks
from reelforge.llm.corpus import select_texts

# Keep batches small: anchor selection allocates several 64-bit values per byte of text.
_BATCH_BYTES = 2**17


def remove_repeated_bytes(
    docs: DataFrame, *, min_length: int = 200, bucket_suffixes: int = 60_000
) -> DataFrame:
    """Remove every substring of `min_length` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries. Returns one row per document with `doc_id`, `n_bytes`,
    `n_removed`, the maximal removed `spans`, and the `kept` bytes, which are binary because a span
    may end inside a multi-byte character.

    Nothing is removed from null, empty or short texts. Rows with a null `doc_id` are dropped, and
    duplicate rows count as one document and do not match each other. `bucket_suffixes` affects
    only task size.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts_df = select_texts(docs)
    anchor_length = max(1, min_length // 4)
    split_fn = partial(_split_passages, window=min_length, lead=anchor_length)
    shared_df = passages.find_shared_passages(texts_df, split_fn, _BATCH_BYTES)

    suffixes_df = shared_df.select(
        "doc_id", F.col("starts")[0].alias("start"), "anchor", "passage"
    )
    sort_fn = partial(
        _sort_in_buckets,
        window=min_length,
        lead=anchor_length,
        bucket_suffixes=bucket_suffixes,
    )
    intra_bucket_df, boundary_df = sort_fn(suffixes_df)
    reversed_spans_df, boundary_df = sort_fn(boundary_df)
    cross_bucket_df = reversed_spans_df.selectExpr("doc_id", "-stop", "-start").union(
        _compare_windows(boundary_df, min_length)
    )
    intra_doc_df = (
        shared_df.filter(F.size("starts") > 1)
        .select("doc_id", F.explode("starts").alias("start"), "length")
        .select("doc_id", "start", (F.col("start") + F.col("length")).alias("stop"))
    )
    return tasks.map_batches(
        passages.with_spans(
            texts_df, intra_bucket_df.union(cross_bucket_df).union(intra_doc_df)
        ),
        _remove_spans,
        f"doc_id long, n_bytes long, n_removed long, spans {passages.SPANS_TYPE}, kept binary",
    )


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a token matrix (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot, and only rows equal to the pivot advance to
    the next token. All unsorted partitions are split in a single step, so there is no recursion.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(keys))
    starts, sizes, depths = np.array([[0], [len(keys)], [0]])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = arrays.concat_ranges(starts, sizes)
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[positions]
        tokens = keys[rows, depths[partition_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        subpartition_ids = 3 * partition_ids + (tokens >= pivots) + (tokens > pivots)
        order[positions] = rows[np.argsort(subpartition_ids, kind="stable")]

        sizes = np.bincount(subpartition_ids, minlength=3 * len(sizes))
        starts = positions.take(arrays.offsets_of(sizes)[:-1], mode="clip")
        depths = np.repeat(depths, 3)
        depths[1::3] += 1
    return order


class SuffixArray:
    """The slices of `data` from `starts` to `stops`, sorted by their first `depth` bytes."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, depth: int
    ):
        width = 8 * tasks.compute_partition_count(depth, 8)
        prefixes = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        prefixes *= np.arange(width) < (stops - starts)[:, None]
        order = multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
        self._ranks = np.argsort(order)
        prefixes = prefixes[order]
        mismatches = prefixes[1:] != prefixes[:-1]
        self._common = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), width
        )

    def groups(
        self, length: int, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return group ids by `length`-byte prefix and a mask marking the first and last groups."""
        ids_by_rank = arrays.offsets_of(self._common < length)
        group_ids = ids_by_rank[self._ranks[suffixes]]
        return group_ids, (group_ids == 0) | (group_ids == ids_by_rank[-1])


def _split_passages(texts: pa.Array, window: int, lead: int) -> passages.Passages:
    data, offsets = arrays.unpack_binary(texts)
    hashes = arrays.read_uint64_windows(data)[:-1] & arrays.BYTE_MASKS[min(lead, 8)]
    hashes *= arrays.GOLDEN_RATIO_64
    runs = passages.find_runs(hashes, offsets, window, lead)
    anchor_hashes = arrays.hash_slices(data, runs.anchor, runs.anchor + lead)
    return passages.Passages(runs, anchor_hashes, data, runs.start, runs.stop)


def _sort_in_buckets(
    suffixes: DataFrame, window: int, lead: int, bucket_suffixes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate spans within each `bucket` and its reversed boundary passages."""
    n_buckets = tasks.compute_partition_count(suffixes.count(), bucket_suffixes)
    n_partitions = tasks.compute_task_count(suffixes.sparkSession, n_buckets)
    prefix = F.substring("passage", F.col("anchor") + 1, window)
    partitioned_df = suffixes.repartitionByRange(
        n_partitions, prefix, "doc_id", "start"
    )
    search_fn = partial(
        _search_range, window=window, lead=lead, bucket_suffixes=math.inf
    )
    if n_partitions < n_buckets:
        # Sort each partition so that its task can split it into buckets while streaming.
        partitioned_df = partitioned_df.sortWithinPartitions(prefix)
        search_fn = partial(search_fn, bucket_suffixes=bucket_suffixes)
    schema = "doc_id long, start int, stop int, bucket long, anchor int, passage binary"
    results_df = tasks.store(
        tasks.map_partitions(partitioned_df, search_fn, schema), "sorted-buckets"
    )
    is_span = F.col("bucket").isNull()
    return results_df.filter(is_span).select(
        "doc_id", "start", "stop"
    ), results_df.filter(~is_span)


def _search_range(
    batches: Iterator[pa.RecordBatch], window: int, lead: int, bucket_suffixes: float
) -> Iterator[tasks.Columns]:
    bucket_id = TaskContext.get().partitionId() << 32
    buffer = []
    for batch in batches:
        if sum(map(len, buffer)) >= bucket_suffixes:
            yield from _search_bucket(
                pa.concat_batches(buffer), bucket_id, window, lead
            )
            bucket_id, buffer = bucket_id + 1, []
        buffer.append(batch)
    if buffer:
        yield from _search_bucket(pa.concat_batches(buffer), bucket_id, window, lead)


def _search_bucket(
    bucket: pa.RecordBatch, bucket_id: int, window: int, lead: int
) -> Iterator[tasks.Columns]:
    data, offsets = arrays.unpack_binary(bucket["passage"])
    anchors = bucket["anchor"].to_numpy()
    reversed_data = data[::-1]
    suffix_starts = offsets[:-1] + anchors
    doc_anchors = bucket["start"].to_numpy() + anchors
    forward = SuffixArray(data, suffix_starts, offsets[1:], window)
    backward = SuffixArray(
        reversed_data,
        len(data) - suffix_starts,
        len(data) - offsets[:-1],
        window - lead,
    )

    # A window starting `shift` bytes before the anchor is a duplicate if another suffix matches
    # that many bytes backward and the remaining bytes forward.
    min_shift = window - (offsets[1:] - suffix_starts)
    duplicate_extents = _MatchExtent(len(bucket), window)
    boundary_extents = _MatchExtent(len(bucket), window)
    for shift in range(window - lead + 1):
        candidate_idx = np.flatnonzero((min_shift <= shift) & (shift <= anchors))
        forward_ids, at_boundary = forward.groups(window - shift, candidate_idx)
        backward_ids, _ = backward.groups(shift, candidate_idx)
        _, first_idx, inverse_idx, counts = np.unique_all(
            (forward_ids << 32) + backward_ids
        )
        duplicate_extents.add(candidate_idx[counts[inverse_idx] > 1], shift)
        boundary_extents.add(candidate_idx[first_idx[at_boundary[first_idx]]], shift)

    rows, before, after = duplicate_extents.found()
    null_columns = [pa.nulls(len(rows))] * 3
    yield bucket["doc_id"].take(rows), doc_anchors[rows] - before, doc_anchors[
        rows
    ] + after, *null_columns

    rows, before, after = boundary_extents.found()
    reversed_passages = reversed_data[
        arrays.concat_ranges(len(data) - suffix_starts[rows] - after, before + after)
    ]
    yield (
        bucket["doc_id"].take(rows),
        -(doc_anchors[rows] + after),
        -(doc_anchors[rows] - before),
        np.full(len(rows), bucket_id),
        after - lead,
        arrays.pack_binary(reversed_passages, arrays.offsets_of(before + after)),
    )


class _MatchExtent:
    """The extent of each suffix's recorded windows. All contain its anchor, so form one span."""

    def __init__(self, size: int, window: int):
        self._window = window
        self._before, self._after = np.zeros((2, size), np.int64)

    def add(self, suffixes: np.ndarray, shift: int) -> None:
        self._before[suffixes] = np.maximum(self._before[suffixes], shift)
        self._after[suffixes] = np.maximum(self._after[suffixes], self._window - shift)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return suffixes with a recorded window and their backward and forward byte extents."""
        suffixes = np.flatnonzero(self._after)
        return suffixes, self._before[suffixes], self._after[suffixes]


def _compare_windows(boundary_df: DataFrame, window: int) -> DataFrame:
    """Return the spans of windows that occur in multiple buckets, matched by SHA-256 digest.

    One occurrence per bucket is enough, since duplicates within a bucket were already found.
    """
    shift = F.explode(F.sequence(F.lit(0), F.length("passage") - window))
    windows_df = boundary_df.withColumn("shift", shift).select(
        F.unhex(F.sha2(F.substring("passage", F.col("shift") + 1, window), 256)).alias(
            "digest"
        ),
        "bucket",
        F.struct("doc_id", (F.col("start") + F.col("shift")).alias("start")).alias(
            "place"
        ),
    )
    return (
        windows_df.groupBy("digest", "bucket")
        .agg(F.min("place").alias("place"))
        .withColumn("buckets", F.count("*").over(Window.partitionBy("digest")))
        .filter(F.col("buckets") > 1)
        .select(
            "place.doc_id", "place.start", (F.col("place.start") + window).alias("stop")
        )
    )


def _remove_spans(batch: pa.RecordBatch) -> tasks.Columns:
    spans = passages.Spans.merge(batch)
    n_bytes = np.diff(arrays.unpack_binary(batch["text"])[1])
    return (
        batch["doc_id"],
        n_bytes,
        spans.sizes(),
        spans.cells(),
        spans.cut_from(batch["text"]),
    )
