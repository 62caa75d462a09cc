"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from reelforge.llm import arrays, words

# Bytes are counted in these groups, plus one for all other ASCII and one for non-ASCII bytes.
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
)
_BYTE_TO_GROUP = np.repeat([len(_BYTE_GROUPS), len(_BYTE_GROUPS) + 1], 128).astype(
    np.int32
)
for _group, _characters in enumerate(_BYTE_GROUPS):
    _BYTE_TO_GROUP[list(_characters.encode())] = _group

_WORD_LENGTH_BINS = 16
_REPETITION_NGRAM_SIZES = (1, 2, 5)

N_FEATURES = (
    len(_BYTE_GROUPS)
    + 2
    + _WORD_LENGTH_BINS
    + 2 * (len(_REPETITION_NGRAM_SIZES) + 1)
    + 1
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return `N_FEATURES` roughly unit-scale features per text, all zero for an empty text.

    The features are the byte group and word length distributions, the word and n-gram repetition
    ratios, and the log word count. A square root transform gives small ratios more influence.
    """
    data, text_offsets = arrays.unpack_binary(texts)
    text_words = words.split_at_whitespace(texts)
    length_bins = (
        np.minimum(text_words.stops - text_words.starts, _WORD_LENGTH_BINS) - 1
    )
    repetition_ratios = _compute_repetition_ratios(text_words)
    return np.column_stack(
        [
            np.sqrt(
                _compute_category_ratios(
                    _BYTE_TO_GROUP[data], text_offsets, len(_BYTE_GROUPS) + 2
                )
            ),
            np.sqrt(
                _compute_category_ratios(
                    length_bins, text_words.offsets, _WORD_LENGTH_BINS
                )
            ),
            np.sqrt(repetition_ratios),
            repetition_ratios,
            np.log1p(np.diff(text_words.offsets)) / 10,
        ]
    )


def _compute_category_ratios(
    categories: np.ndarray, offsets: np.ndarray, n_categories: int
) -> np.ndarray:
    sizes = np.diff(offsets)
    flat_indices = np.repeat(np.arange(len(sizes)) * n_categories, sizes) + categories
    counts = np.bincount(flat_indices, minlength=len(sizes) * n_categories).reshape(
        -1, n_categories
    )
    return counts / np.maximum(sizes, 1)[:, None]


def _compute_repetition_ratios(text_words: words.Words) -> np.ndarray:
    """Return each text's ratios of duplicate n-grams (per size) and of identical adjacent words."""
    hashes = text_words.hashes()
    word_counts = np.diff(text_words.offsets)
    ratios = []
    for ngram_size in _REPETITION_NGRAM_SIZES:
        ngram_counts = np.maximum(word_counts - ngram_size + 1, 0)
        ngram_hashes = arrays.hash_windows(hashes, ngram_size)[
            arrays.concat_ranges(text_words.offsets[:-1], ngram_counts)
        ]
        *_, distinct_offsets = words.count_terms(
            ngram_hashes, arrays.offsets_of(ngram_counts), bits=40
        )
        ratios.append(
            (ngram_counts - np.diff(distinct_offsets)) / np.maximum(ngram_counts, 1)
        )
    pair_counts = np.maximum(word_counts - 1, 0)
    is_repeat = (hashes[1:] == hashes[:-1])[
        arrays.concat_ranges(text_words.offsets[:-1], pair_counts)
    ]
    ratios.append(
        arrays.row_sums(is_repeat, arrays.offsets_of(pair_counts))
        / np.maximum(pair_counts, 1)
    )
    return np.column_stack(ratios)
