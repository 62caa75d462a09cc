"""Finding benchmark items in a corpus, even with other numbers, names and units put in.

Both sides are read as templates and cut into windows, which are joined on their hashes. Windows
that line up form an occurrence, and it counts if its slots are filled consistently: what is one
name, number or unit in the item must be one in the document, and the other way round.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelforge.llm import arrays, tasks
from reelforge.llm.corpus import select_texts
from reelforge.llm.templates import extract_templates
from reelforge.operators.joins import join_spread

# Caps the Bloom filter of benchmark windows at 2**22 blocks of 64 bits (32 MB).
_MAX_FILTER_BITS = 22
# Bit offsets of the 6-bit fields in a window hash that select which bits to set within a block.
_BLOOM_HASH_SHIFTS = (24, 30, 36)

# `tokens` and `n_plain` are per-text counts; `plain` holds the positions in the text of the
# window's literal (non-slot) words.
_WINDOWS_SCHEMA = (
    "id long, reading int, tokens int, n_plain int, position int, template long, "
    "slots array<long>, plain array<int>"
)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **match_options: float
) -> DataFrame:
    """Flag whether each document is `contaminated`, passing `match_options` to `find_leaks`.

    Also returns `doc_id`, `n_items`, the maximum `overlap` with an item, and whether any leak is
    `reparameterised`. Null or empty texts are never flagged, and an empty benchmark flags nothing.
    Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`.
    """
    leaks_by_doc = find_leaks(docs, benchmark, **match_options).groupBy("doc_id")
    summary_df = leaks_by_doc.agg(
        F.lit(True).alias("contaminated"),
        F.count("*").alias("n_items"),
        F.max("overlap").alias("overlap"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        select_texts(docs)
        .select("doc_id")
        .join(summary_df, "doc_id", "left")
        .fillna(0)
        .fillna(False)
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Find `benchmark` (item_id, text) items in documents, one row per `doc_id` and `item_id`.

    `window` is the window size in tokens. Null items and items shorter than a window are never
    reported, since their matches are indistinguishable from chance. An item matches if consistent
    occurrences cover at least `min_tokens` of its tokens, or all of them. `overlap` is the fraction
    covered, and `reparameterised` indicates whether any slot value differs.

    An occurrence may have any number of slots. Because unrelated lists of numbers have the same
    slots, it must also match at least half a window of literal words, at any distance, or all of
    the item's literal words. An item with no literal words only matches with its original values.
    """
    generate_windows = partial(_generate_windows, window=window)
    items_df = select_texts(benchmark.select(F.col("item_id").alias("doc_id"), "text"))
    item_windows_df = tasks.store(
        tasks.map_partitions(items_df, generate_windows, _WINDOWS_SCHEMA),
        "benchmark-windows",
    )
    generate_candidates = partial(
        generate_windows,
        bloom=docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_windows_df)
        ),
    )
    doc_windows_df = tasks.store(
        tasks.map_partitions(select_texts(docs), generate_candidates, _WINDOWS_SCHEMA),
        "likely-windows",
    )

    group_keys = ["doc_id", "item_id", "reading", "tokens"]
    matches_df = _join_windows(doc_windows_df, item_windows_df)
    occurrences_df = matches_df.groupBy(*group_keys, "n_plain", "shift").agg(
        F.size(_collect_distinct_elements(F.col("plain"))).alias("plain"),
        _collect_distinct_elements(
            F.sequence("position", F.col("position") + (window - 1))
        ).alias("covered"),
        _collect_distinct_elements(F.arrays_zip("slots", "filled")).alias("bindings"),
    )
    has_changed_slot = F.exists(
        "bindings", lambda binding: binding["slots"] != binding["filled"]
    )
    has_enough_literals = (2 * F.col("plain") >= window) | (
        F.col("plain") == F.col("n_plain")
    )
    coverage_df = (
        occurrences_df.filter(
            has_enough_literals
            & (_score_binding_consistency(F.col("bindings")) >= min_consistency)
        )
        .groupBy(*group_keys)
        .agg(
            F.size(_collect_distinct_elements(F.col("covered"))).alias("covered"),
            F.bool_and(~has_changed_slot).alias("same"),
        )
        .filter(F.col("covered") >= F.least("tokens", F.lit(min_tokens)))
    )
    best_match = F.max(
        F.struct((F.col("covered") / F.col("tokens")).alias("overlap"), "same")
    )
    return coverage_df.groupBy("doc_id", "item_id").agg(
        best_match["overlap"].alias("overlap"),
        (~best_match["same"]).alias("reparameterised"),
    )


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join document and item windows on their hash, adding the `shift` between their positions.

    Joining slot-only windows directly would effectively cross join all tables of numbers, so they
    are compared only at shifts where a window with a literal word already matches.
    """
    doc_windows = doc_windows.selectExpr(
        "id AS doc_id", "position AS at", "template", "slots AS filled", "plain"
    )
    item_windows = item_windows.withColumnRenamed("id", "item_id")
    has_literal = F.size("plain") > 0
    literal_df, slot_only_df = (
        doc_windows.filter(condition).drop("plain")
        for condition in (has_literal, ~has_literal)
    )
    seeds_df = join_spread(
        literal_df, item_windows.filter(has_literal), ["template"], spread_by=["doc_id"]
    )
    seeds_df = seeds_df.withColumn("shift", F.col("at") - F.col("position"))

    shifts_df = seeds_df.select("doc_id", "item_id", "reading", "shift").distinct()
    expected_df = join_spread(
        shifts_df,
        item_windows.filter(~has_literal),
        ["item_id", "reading"],
        spread_by=["doc_id"],
    ).withColumn("at", F.col("position") + F.col("shift"))
    return seeds_df.unionByName(
        expected_df.join(slot_only_df, ["doc_id", "at", "template"])
    )


def _collect_distinct_elements(array_column: Column) -> Column:
    """Collect the distinct array elements per group. Here, item length bounds the result size."""
    return F.array_distinct(F.flatten(F.collect_set(array_column)))


def _score_binding_consistency(bindings: Column) -> Column:
    """Score how close distinct slot bindings are to one-to-one: 1 if one-to-one or empty."""
    distinct_counts = [
        F.size(F.array_distinct(bindings[side])) for side in ("slots", "filled")
    ]
    return F.coalesce(
        F.try_divide(F.least(*distinct_counts), F.size(bindings)), F.lit(1.0)
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter to prune most corpus windows before the join (no false negatives)."""
    index_bits = min(windows.count().bit_length() + 3, _MAX_FILTER_BITS)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(template >> {shift} & 63))" for shift in _BLOOM_HASH_SHIFTS
    )
    block_index = F.shiftrightunsigned("template", 64 - index_bits).alias("cell")
    block_masks = (
        windows.groupBy(block_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("mask"))
        .toArrow()
    )
    blocks = np.zeros(2**index_bits, np.int64)
    blocks[block_masks["cell"].to_numpy()] = block_masks["mask"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    masks = blocks.take((hashes >> (65 - len(blocks).bit_length())).view(np.int64))
    indices = np.flatnonzero(masks != 0)
    for shift in _BLOOM_HASH_SHIFTS:
        indices = indices[
            (masks[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices


def _generate_windows(
    batches: Iterator[pa.RecordBatch], window: int, bloom: Broadcast | None = None
) -> Iterator[tasks.Columns]:
    for batch in tasks.split_batches(batches):
        for variant, templates in enumerate(extract_templates(batch["text"])):
            hashes = (
                arrays.hash_windows(templates.symbols, window) * 4 + variant
            ) * arrays.GOLDEN_RATIO_64
            starts = (
                np.arange(len(hashes))
                if bloom is None
                else _probe_bloom_filter(bloom.value, hashes)
            )
            offsets = templates.offsets
            text_indices = np.searchsorted(offsets, starts, side="right") - 1
            in_bounds = starts + window <= offsets[text_indices + 1]
            starts = starts[in_bounds]
            text_indices = text_indices[in_bounds]
            positions = starts[:, None] + np.arange(window)
            values = templates.values[positions].view(np.int64)
            slot_counts = np.count_nonzero(values, axis=1)
            literal_positions = (positions - offsets[text_indices, None])[values == 0]
            slot_offsets = np.searchsorted(
                np.flatnonzero(templates.values != 0), offsets
            )
            yield (
                batch["doc_id"].take(text_indices),
                np.full(len(text_indices), variant),
                np.diff(offsets)[text_indices],
                np.diff(offsets - slot_offsets)[text_indices],
                starts - offsets[text_indices],
                hashes[starts].view(np.int64),
                arrays.pack_lists(values[values != 0], arrays.offsets_of(slot_counts)),
                arrays.pack_lists(
                    literal_positions, arrays.offsets_of(window - slot_counts)
                ),
            )
