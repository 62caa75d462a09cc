"""Split batches of texts into words without creating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelforge.llm import arrays

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """Words as slices of the UTF-8 buffer `data`. `offsets` delimits the words of each text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return arrays.hash_slices(self.data, self.starts, self.stops)

    def strings(self) -> pa.StringArray:
        """Return the words as a string array."""
        return self._cells(self.stops).view(pa.string())

    def single_spaced(self) -> "Words":
        """Return a copy with exactly one space after each word."""
        data, bounds = arrays.unpack_binary(self._cells(self.stops + 1))
        data = data.copy()
        data[bounds[1:] - 1] = _SPACE
        return Words(data, bounds[:-1], bounds[1:] - 1, self.offsets)

    def _cells(self, stops: np.ndarray) -> pa.BinaryArray:
        edges = np.zeros(2 * len(stops) + 1, np.int64)
        edges[1::2], edges[2::2] = self.starts, stops
        gaps_and_words = arrays.pack_binary(self.data, edges)
        return gaps_and_words.take(np.arange(1, len(gaps_and_words), 2))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return (data == _SPACE) | between(data, "\t", "\r")


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters."""
    return between(data | 0x20, "a", "z")


def split_at_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    data, bounds = _lines(texts)
    return _runs(data, bounds, ~is_whitespace(data))


def split_at_punctuation(texts: pa.Array) -> Words:
    """Split texts into alphanumeric runs, keeping a period or comma between two digits.

    Non-ASCII characters count as letters, except for Latin-1 symbols and U+2000 to U+2FFF.
    """
    data, bounds = _lines(texts)
    is_digit = between(data, "0", "9")
    in_word = is_digit | is_letter(data) | (data >= 0x80)
    in_word[1:-1] |= (
        is_digit[:-2] & is_digit[2:] & ((data == ord(".")) | (data == ord(",")))[1:-1]
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        symbol_indices = np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)
        in_word.put(symbol_indices, False, mode="clip")
    return _runs(data, bounds, in_word)


def count_terms(
    hashes: np.ndarray, offsets: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms in ascending order, their counts, and per-text offsets.

    A term is the top `bits` bits of a hash. The text index must fit in the remaining bits.
    """
    text_keys = np.arange(len(offsets), dtype=np.uint64) << bits
    keys = np.repeat(text_keys[:-1], np.diff(offsets)) | (hashes >> (64 - bits))
    keys.sort()
    runs = arrays.run_offsets(keys)
    keys = keys[runs[:-1]]
    return (
        (keys & (2**bits - 1)).view(np.int64),
        np.diff(runs),
        np.searchsorted(keys, text_keys),
    )


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets with a newline after each text, so that no word spans two texts."""
    return arrays.unpack_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


def _runs(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> Words:
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    stops = edges[1::2].copy()
    return Words(data, starts, stops, np.searchsorted(starts, bounds))
