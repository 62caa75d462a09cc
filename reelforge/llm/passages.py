"""Split texts into passages so that duplicate windows can be grouped cheaply.

A window is a fixed number of symbols (bytes or words). Its minimizer (Roberts et al., 2004), called
`lead` in the schemas, is the substring with the smallest hash, so identical windows have the same
minimizer at the same offset. Consecutive windows usually share a minimizer and together form a
passage; each window in the corpus belongs to exactly one passage. A passage with a unique minimizer
cannot contain a duplicate window, so most of a corpus can be pruned without missing a match.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm import arrays, tasks

SPANS_TYPE = "array<struct<start: int, stop: int>>"

_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class WindowRuns:
    """Each passage's `text` index and its start, stop and minimizer symbol offsets in the batch."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    text_offsets: np.ndarray


@dataclass(frozen=True)
class Passages:
    """The passages in a batch of texts, each with its minimizer hash and byte range in `data`."""

    runs: WindowRuns
    leads: np.ndarray
    data: np.ndarray
    byte_starts: np.ndarray
    byte_stops: np.ndarray


def find_runs(
    hashes: np.ndarray, offsets: np.ndarray, window: int, lead: int
) -> WindowRuns:
    """Group each text's consecutive windows by minimizer.

    Each entry in `hashes` may depend on up to `lead` symbols starting at its position.
    """
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    n_covered, n_candidates = 1, window - lead + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    run_offsets = arrays.run_offsets(minimizers)
    anchor = (minimizers[run_offsets[:-1]] & _POSITION_MASK).view(np.int64)
    text_indices = np.searchsorted(offsets, anchor, side="right") - 1
    start = np.maximum(run_offsets[:-1], offsets[text_indices])
    stop = np.minimum(run_offsets[1:] - 1 + window, offsets[text_indices + 1])
    is_full = stop - start >= window
    return WindowRuns(
        text_indices[is_full], start[is_full], stop[is_full], anchor[is_full], offsets
    )


def find_shared_passages(
    texts: DataFrame,
    cut: Callable[[pa.Array], Passages],
    batch_bytes: int = tasks.BATCH_BYTES,
) -> DataFrame:
    """Return a materialised table of the passages that share a minimizer with another passage.

    There is one row per document and distinct `passage`, with its ascending `starts` in that
    document, its `length`, the minimizer's offset within it (`anchor`) and the minimizer hash
    (`lead`). Unique minimizers are found by aggregation and filtered out, which avoids a skewed
    join on frequent ones.
    """
    schema = "lead long, count long, doc_id long, number int"
    count_minimizers = partial(_count_anchors, cut=cut)
    minimizer_counts = tasks.map_batches(
        texts, count_minimizers, schema, batch_bytes=batch_bytes
    )
    singletons = (
        minimizer_counts.groupBy("lead")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "number")),
            F.sum("count").alias("n")
        )
        .filter(F.col("n") == 1)
        .groupBy("doc_id")
        .agg(F.collect_list("number").alias("lone"))
    )
    shared_passages = tasks.map_batches(
        texts.join(singletons, "doc_id", "left"),
        partial(_extract_shared_passages, cut=cut),
        "doc_id long, starts array<int>, length int, anchor int, lead long, passage binary",
        batch_bytes=batch_bytes,
    )
    return tasks.store(shared_passages, "shared-passages")


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each text's spans as `starts` and `stops` arrays, which are bounded by its length."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")
    )
    return texts.join(spans_by_doc, "doc_id", "left")


@dataclass(frozen=True)
class Spans:
    """Merged, non-overlapping symbol spans for each text in a batch."""

    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    offsets: np.ndarray

    @classmethod
    def merge(cls, batch: pa.RecordBatch) -> "Spans":
        """Merge overlapping and adjacent spans in a batch of `with_spans` output."""
        starts, offsets = arrays.unpack_lists(batch["starts"])
        stops, _ = arrays.unpack_lists(batch["stops"])
        text_indices = arrays.offsets_to_row_indices(offsets)
        starts, stops = (
            np.sort((text_indices << 32) + positions) for positions in (starts, stops)
        )
        is_gap = np.ones(len(text_indices) + 1, bool)
        is_gap[1:-1] = starts[1:] > stops[:-1]
        text_indices = text_indices[is_gap[:-1]]
        start = starts[is_gap[:-1]] - (text_indices << 32)
        stop = stops[is_gap[1:]] - (text_indices << 32)
        return cls(
            text_indices,
            start,
            stop,
            np.searchsorted(text_indices, np.arange(len(offsets))),
        )

    def sizes(self) -> np.ndarray:
        """Return the number of symbols covered in each text."""
        return np.diff(arrays.offsets_of(self.stop - self.start)[self.offsets])

    def cells(self) -> pa.ListArray:
        """Return each text's spans as a `SPANS_TYPE` value."""
        pairs = pa.StructArray.from_arrays([self.start, self.stop], ["start", "stop"])
        return arrays.pack_lists(pairs, self.offsets)

    def cut_from(self, texts: pa.Array) -> pa.BinaryArray:
        """Return `texts` with these spans removed. The spans must use byte offsets."""
        data, text_offsets = arrays.unpack_binary(texts)
        boundaries = (
            text_offsets[self.text, None] + np.column_stack([self.start, self.stop])
        ).ravel()
        segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        return arrays.pack_binary(
            data[keep_mask], arrays.offsets_of(np.diff(text_offsets) - self.sizes())
        )


def _count_anchors(
    batch: pa.RecordBatch, cut: Callable[[pa.Array], Passages]
) -> tasks.Columns:
    passages = cut(batch["text"])
    minimizers, first_indices, counts = np.unique(
        passages.leads, return_index=True, return_counts=True
    )
    text_indices = passages.runs.text[first_indices]
    passage_numbers = (
        first_indices
        - np.searchsorted(passages.runs.text, np.arange(len(batch)))[text_indices]
    )
    return (
        minimizers.view(np.int64),
        counts,
        batch["doc_id"].take(text_indices),
        passage_numbers,
    )


def _extract_shared_passages(
    batch: pa.RecordBatch, cut: Callable[[pa.Array], Passages]
) -> tasks.Columns:
    passages = cut(batch["text"])
    runs, (singletons, singleton_offsets) = passages.runs, arrays.unpack_lists(
        batch["lone"]
    )
    passage_offsets = np.searchsorted(runs.text, np.arange(len(batch)))
    shared_indices = np.delete(
        np.arange(len(runs.text)),
        passage_offsets[arrays.offsets_to_row_indices(singleton_offsets)] + singletons,
    )

    sizes = passages.byte_stops[shared_indices] - passages.byte_starts[shared_indices]
    content = passages.data[
        arrays.concat_ranges(passages.byte_starts[shared_indices], sizes)
    ]
    passage_bytes = arrays.pack_binary(content, arrays.offsets_of(sizes))
    group_keys = (
        runs.text[shared_indices] << 32
    ) + passage_bytes.dictionary_encode().indices.to_numpy()
    sort_indices = np.argsort(group_keys, kind="stable")
    group_offsets = arrays.run_offsets(group_keys[sort_indices])
    starts = (runs.start - runs.text_offsets[runs.text])[shared_indices[sort_indices]]
    first_indices = shared_indices[sort_indices[group_offsets[:-1]]]
    return (
        batch["doc_id"].take(runs.text[first_indices]),
        arrays.pack_lists(starts, group_offsets),
        runs.stop[first_indices] - runs.start[first_indices],
        runs.anchor[first_indices] - runs.start[first_indices],
        passages.leads[first_indices].view(np.int64),
        passage_bytes.take(sort_indices[group_offsets[:-1]]),
    )
