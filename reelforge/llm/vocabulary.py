"""Compute exact token counts and map a corpus's unbounded vocabulary to a fixed number of classes.

Tokens are ASCII-lowercased words plus one end token per text. The end token and the most frequent
words each have their own class. Any other word, seen or unseen, is assigned a class by its shape
(its first two bytes and last byte). All rare shapes share one fallback class.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelforge.llm import arrays, tasks, words

# Additive smoothing, applied to every token and to one unknown word per shared class.
PSEUDO_COUNT = 0.5

# Larger batches contain a higher share of repeated words.
BATCH_BYTES = 2**22
_MAX_BUFFERED_WORDS = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """The broadcast subset of a vocabulary: `words` and their `counts`, most frequent first.

    It holds all words that occur at least `least_count` times. The first `n_single` words have
    their own class ids, starting at 1 and followed by those of the sorted `shapes`. `masses` holds
    the smoothed class counts. `n_tokens` and `n_distinct` cover the whole corpus, including end
    tokens.
    """

    words: pa.StringArray
    counts: np.ndarray
    least_count: int
    n_single: int
    shapes: np.ndarray
    masses: np.ndarray
    n_texts: int
    n_tokens: int
    n_distinct: int

    def look_up(self, distinct_words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class id and count. The count is 0 for words outside this subset."""
        ranks = (
            pc.index_in(distinct_words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        shape_indices = arrays.find_sorted(
            self.shapes, compute_word_shapes(distinct_words)
        )
        shape_classes = (
            1
            + self.n_single
            + np.where(shape_indices < 0, len(self.shapes), shape_indices)
        )
        classes = np.where(ranks < self.n_single, 1 + ranks, shape_classes)
        return classes.astype(np.uint16), np.append(self.counts, 0)[ranks]


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the ASCII-lowercased words as a dictionary array, with per-text offsets."""
    tokens = words.split_at_whitespace(pc.ascii_lower(texts))
    return tokens.strings().dictionary_encode(), tokens.offsets


def compute_word_shapes(distinct_words: pa.StringArray) -> np.ndarray:
    """Pack the first two bytes and the last byte of each word into an integer."""
    data, bounds = arrays.unpack_binary(distinct_words)
    first, last = bounds[:-1], bounds[1:] - 1
    second = np.minimum(first + 1, last)
    return np.array([1 << 16, 1 << 8, 1]) @ data[np.stack([first, second, last])]


def count_words(texts: DataFrame) -> DataFrame:
    """Store and return a table of each distinct `word` with its `shape` and `count`."""
    schema = "word string, shape int, count long"
    partial_counts = tasks.map_partitions(
        texts.select("text"), _count_partition, schema
    )
    counts = partial_counts.groupBy("word", "shape").agg(F.sum("count").alias("count"))
    return tasks.store(counts, "word-counts")


def build_vocabulary(
    counts: DataFrame, n_texts: int, n_classes: int, max_words: int
) -> Vocabulary:
    """Select up to `n_classes` classes and keep up to `max_words` words from the shared classes."""
    count, top_k = F.col("count"), n_classes // 2 - 1
    top_words = counts.orderBy(count.desc(), "word").limit(top_k)
    tail_words = counts.join(F.broadcast(top_words), "word", "left_anti")
    mass = F.sum(count + PSEUDO_COUNT).alias("mass")
    shapes = (
        tail_words.groupBy("shape")
        .agg(mass)
        .orderBy(F.desc("mass"), "shape")
        .limit(top_k)
    )
    shapes = shapes.toArrow().sort_by("shape")

    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct counts.
    histogram = counts.groupBy("count").agg(F.count("*")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    frequencies, n_words = (column.to_numpy() for column in histogram.columns)
    min_count = int(frequencies[n_words.cumsum() > max_words].max(initial=0)) + 1
    retained = top_words.union(tail_words.filter(count >= min_count)).toArrow()
    retained = retained.sort_by([("count", "descending"), ("word", "ascending")])

    n_top = min(top_k, len(retained))
    retained_counts = retained["count"].to_numpy()
    top_masses = retained_counts[:n_top] + PSEUDO_COUNT
    shape_masses = shapes["mass"].to_numpy()
    rare_mass = (
        (frequencies + PSEUDO_COUNT) @ n_words - top_masses.sum() - shape_masses.sum()
    )
    shared_masses = np.append(shape_masses, rare_mass) + PSEUDO_COUNT
    return Vocabulary(
        words=retained["word"].combine_chunks(),
        counts=retained_counts,
        least_count=min_count,
        n_single=n_top,
        shapes=shapes["shape"].to_numpy(),
        masses=np.r_[n_texts + PSEUDO_COUNT, top_masses, shared_masses],
        n_texts=n_texts,
        n_tokens=int(frequencies @ n_words) + n_texts,
        n_distinct=int(n_words.sum()) + (n_texts > 0),
    )


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    dictionaries, counts = [], []
    for batch in tasks.split_batches(batches, batch_bytes=BATCH_BYTES):
        encoded, _ = dictionary_encode_words(batch["text"])
        dictionaries.append(encoded.dictionary)
        counts.append(np.bincount(encoded.indices.to_numpy()))
        if sum(map(len, dictionaries)) > _MAX_BUFFERED_WORDS:
            yield _merge_word_counts(dictionaries, counts)
            dictionaries, counts = [], []
    if dictionaries:
        yield _merge_word_counts(dictionaries, counts)


def _merge_word_counts(
    dictionaries: list[pa.StringArray], counts: list[np.ndarray]
) -> tasks.Columns:
    encoded = pa.concat_arrays(dictionaries).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), np.concatenate(counts))
    return encoded.dictionary, compute_word_shapes(encoded.dictionary), totals
