"""Word-level substring deduplication using one FM-index per shard.

The corpus is sharded by content rather than by document. Passages are partitioned by their `lead`
key (see `passages`), so identical windows are co-located and no document is sent to every shard.
Each shard indexes its passages in corpus order and streams them through backward search. Hot keys
with more passages than fit in a shard are exploded into windows, which are deduplicated first.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm import arrays, passages, tasks, words
from reelforge.llm.corpus import select_texts
from reelforge.llm.fm_index import FmIndex
from reelforge.operators.dedup import deduplicate_keep_first
from reelforge.operators.joins import join_spread


def remove_repeated_words(
    docs: DataFrame,
    *,
    window: int = 20,
    keep_layout: bool = True,
    shard_passages: int = 40_000,
) -> DataFrame:
    """Remove every sequence of `window` words that also starts earlier in the corpus.

    The first occurrence is kept, ordered by `doc_id` and then by position within the document.
    Words are split on ASCII whitespace and compared exactly. Returns one row per document with
    `doc_id`, `n_words`, `n_removed`, the maximal `spans` of removed words, and the `text` without
    those words or their trailing whitespace. If `keep_layout` is false, the remaining words are
    joined by single spaces.

    Null texts become empty and short texts are unchanged. Rows with a null `doc_id` are dropped,
    and duplicate rows count as one document. `shard_passages` affects only task size.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts_df = select_texts(docs)
    shared_df = passages.find_shared_passages(
        texts_df, partial(_split_passages, window=window, lead=max(1, window // 3))
    )
    key_counts_df = shared_df.groupBy("lead").count()
    hot_keys_df = tasks.store(
        key_counts_df.filter(F.col("count") > shard_passages), "crowded-leads"
    )
    candidates_df = _select_first_occurrences(shared_df)
    duplicate_dfs = []
    if not hot_keys_df.isEmpty():
        join_hot_keys = partial(
            join_spread, candidates_df, hot_keys_df, ["lead"], spread_by=["doc_id"]
        )
        windows_df = _explode_windows(join_hot_keys(how="left_semi"), window)
        deduped_df = tasks.store(
            deduplicate_keep_first(windows_df, ["passage"], ["doc_id", "start"]),
            "first-windows",
        )
        duplicate_dfs.append(
            _as_spans(windows_df.join(deduped_df, ["doc_id", "start"], "left_anti"))
        )
        candidates_df = join_hot_keys(how="left_anti").unionByName(deduped_df)
    duplicate_starts = F.explode(F.slice("starts", 2, F.size("starts")))
    duplicate_dfs.append(_as_spans(shared_df.withColumn("start", duplicate_starts)))

    n_shards = tasks.compute_partition_count(candidates_df.count(), shard_passages)
    matches_df = tasks.map_shards(
        candidates_df.withColumn("shard", F.pmod(F.hash("lead"), n_shards)),
        n_shards,
        partial(_search_shard, window=window),
        "doc_id long, start int, stop int",
    )
    return tasks.map_batches(
        passages.with_spans(
            texts_df, reduce(DataFrame.union, duplicate_dfs, matches_df)
        ),
        partial(_remove_spans, keep_layout=keep_layout),
        f"doc_id long, n_words long, n_removed long, spans {passages.SPANS_TYPE}, text string",
    )


def _split_passages(texts: pa.Array, window: int, lead: int) -> passages.Passages:
    tokens = words.split_at_whitespace(texts).single_spaced()
    hashes = arrays.hash_windows(tokens.hashes(), lead)
    runs = passages.find_runs(hashes, tokens.offsets, window, lead)
    byte_ranges = tokens.starts[runs.start], tokens.stops[runs.stop - 1]
    return passages.Passages(runs, hashes[runs.anchor], tokens.data, *byte_ranges)


def _select_first_occurrences(shared: DataFrame) -> DataFrame:
    return shared.select(
        "doc_id", F.col("starts")[0].alias("start"), "length", "lead", "passage"
    )


def _as_spans(passages_df: DataFrame) -> DataFrame:
    return passages_df.selectExpr("doc_id", "start", "start + length AS stop")


def _explode_windows(skewed_df: DataFrame, window: int) -> DataFrame:
    """Emit one passage per window, with its own hash as `lead`, to redistribute hot keys."""
    passage = F.array_join(F.slice("words", F.col("shift") + 1, window), " ").cast(
        "binary"
    )
    return (
        skewed_df.withColumn("words", F.split(F.col("passage").cast("string"), " "))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.col("length") - window)))
        .select(
            "doc_id",
            (F.col("start") + F.col("shift")).alias("start"),
            F.lit(window).alias("length"),
            F.xxhash64(passage).alias("lead"),
            passage.alias("passage"),
        )
    )


def _search_shard(shard: pa.RecordBatch, window: int) -> tasks.Columns:
    """Return duplicate spans: exact copies of earlier passages, and FM-index matches otherwise."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    _, first_idx = np.unique(
        shard["passage"].dictionary_encode().indices, return_index=True
    )
    duplicate_idx = np.delete(np.arange(len(shard)), first_idx)
    full_spans = np.stack(
        [
            duplicate_idx,
            np.zeros_like(duplicate_idx),
            shard["length"].to_numpy()[duplicate_idx],
        ]
    )

    _, _, key_idx, key_counts = np.unique_all(shard["lead"].to_numpy()[first_idx])
    candidate_idx = first_idx[key_counts[key_idx] > 1]
    tokens = words.split_at_whitespace(shard["passage"].take(candidate_idx))
    symbols = tokens.strings().dictionary_encode().indices.to_numpy()
    matches = FmIndex(symbols, tokens.offsets).earlier_matches(
        symbols, tokens.offsets, window
    )

    match_spans = [
        np.stack([candidate_idx[text_idx], start, stop])
        for text_idx, start, stop in matches
    ]
    passage_idx, start, stop = np.hstack([full_spans, *match_spans])
    passage_start = shard["start"].to_numpy()[passage_idx]
    return (
        shard["doc_id"].take(passage_idx),
        passage_start + start,
        passage_start + stop,
    )


def _remove_spans(batch: pa.RecordBatch, keep_layout: bool) -> tasks.Columns:
    spans = passages.Spans.merge(batch)
    tokens = words.split_at_whitespace(batch["text"])
    if keep_layout:
        texts = batch["text"]
        # Word offsets include one separator after each text.
        text_offsets = arrays.unpack_binary(texts)[1] + np.arange(len(batch) + 1)
    else:
        tokens = tokens.single_spaced()
        text_offsets = np.append(tokens.starts, len(tokens.data))[tokens.offsets]
        texts = arrays.pack_binary(tokens.data, text_offsets)

    word_starts = np.append(tokens.starts, len(tokens.data))
    first_word = tokens.offsets[spans.text]
    start, stop = (
        word_starts[first_word + np.stack([spans.start, spans.stop])]
        - text_offsets[spans.text]
    )
    stop = np.minimum(stop, np.diff(arrays.unpack_binary(texts)[1])[spans.text])
    deduped_texts = passages.Spans(spans.text, start, stop, spans.offsets).cut_from(
        texts
    )
    if not keep_layout:
        deduped_texts = pc.ascii_rtrim(deduped_texts.view(pa.string()), " ")
    return (
        batch["doc_id"],
        np.diff(tokens.offsets),
        spans.sizes(),
        spans.cells(),
        deduped_texts,
    )
