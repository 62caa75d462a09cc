"""Encode texts with a pretrained tokenizer, caching the token ids of each distinct word."""

import os
import string
from array import array
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reelforge.llm import arrays, words

# Per-worker cache of text segments and their ids: its byte limit and its hash table's index bits.
_MEMORY_BYTES = 2**26
_SLOT_BITS = 23

# A plain word contains only Latin-1 letters, with an optional leading space.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^ ?[{_LETTERS}]+$"
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_BLANK_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_PROBE_TEXT = f"It's of the best,  isn't it?\n\n In 1984...\nThe U.S. café! (x.y),\t{_LETTERS} McCoy "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file, whose size does not depend on the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Caching encoder that returns exactly the tokenizer's ids, without adding its special tokens.

    In byte-level and word-level tokenizers, no token spans a word and the whitespace or punctuation
    after it. Texts are therefore split there, and only uncached segments are tokenized. Plain words
    go directly to the model, with a character mapping replacing normalization and pre-tokenization.
    Falls back to encoding whole texts if this changes the ids of a probe text.
    """

    def __init__(self, definition: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        max_id = max(self._tokenizer.get_vocab_size() - 1, end_id)
        self.dtype = np.uint16 if max_id < 2**16 else np.uint32
        self._slots = np.zeros(2**_SLOT_BITS, np.int32)
        self._pieces = _GrowableBinaryArray()
        self._ids = _GrowableBinaryArray()

        self._spelling = _get_letter_mapping(self._tokenizer)
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added, *added])
        if self.encode(pa.array([probe]))[0][:-1].tolist() != self._whole(probe):
            self._spelling = None
            self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with the end id appended to each text, and per-text offsets."""
        data, bounds = arrays.unpack_binary(texts)
        is_split = (
            _find_safe_split_points(data)
            if self._spelling
            else np.zeros(len(data) + 1, bool)
        )
        is_split[bounds] = True
        split_points = np.flatnonzero(is_split)
        segments = arrays.pack_binary(data, split_points).dictionary_encode()
        rows = self._remember(segments.dictionary)
        ids, segment_offsets = arrays.unpack_binary(
            self._ids.take(rows).take(segments.indices), self.dtype
        )
        offsets = segment_offsets[np.searchsorted(split_points, bounds)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _remember(self, distinct_segments: pa.BinaryArray) -> np.ndarray:
        """Return each segment's cache row, adding misses. Compare bytes as hashes can collide."""
        if self._pieces.size() + self._ids.size() > _MEMORY_BYTES:
            self._forget()
        data, bounds = arrays.unpack_binary(distinct_segments)
        slots = arrays.hash_slices(data, bounds[:-1], bounds[1:]) >> (64 - _SLOT_BITS)
        rows = self._slots.take(slots.view(np.int64))
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(rows), distinct_segments)
        )
        new_segments = distinct_segments.take(misses)
        self._ids.extend(self._ask(new_segments.view(pa.string())))
        self._slots[slots[misses]] = rows[misses] = self._pieces.extend(new_segments)
        return rows

    def _forget(self) -> None:
        self._slots[:] = 0
        self._pieces, self._ids = _GrowableBinaryArray(), _GrowableBinaryArray()

    def _ask(self, segments: pa.StringArray) -> pa.BinaryArray:
        tokenize = self._tokenizer.model.tokenize
        letter_map = self._spelling
        plain_mask = np.asarray(pc.match_substring_regex(segments, _PLAIN_WORD)) & bool(
            letter_map
        )
        ids = [
            (
                [token.id for token in tokenize(text.translate(letter_map))]
                if is_plain
                else self._whole(text)
            )
            for text, is_plain in zip(np.asarray(segments), plain_mask.tolist())
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), self.dtype)
        return arrays.pack_binary(flat_ids, arrays.offsets_of(list(map(len, ids))))

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def encoder_for(definition: str, end_id: int) -> Encoder:
    """Return this worker's encoder, whose cache is reused across tasks."""
    return Encoder(definition, end_id)


class _GrowableBinaryArray:
    """An append-only array of binary values. Row 0 holds an empty value."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def size(self) -> int:
        return len(self._data) + 4 * len(self._offsets)

    def extend(self, values: pa.BinaryArray) -> np.ndarray:
        """Append values and return their row indices."""
        (data, offsets), first_row = (
            arrays.unpack_binary(values),
            len(self._offsets) - 1,
        )
        self._offsets.frombytes(
            (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        )
        self._data += data.tobytes()
        return first_row + np.arange(len(values))

    def take(self, rows: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers).take(
            rows
        )


def _get_letter_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map letters and a leading space to their model input form; None without a pre-tokenizer."""
    if tokenizer.pre_tokenizer is None:
        return None

    def preprocess(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    return str.maketrans(
        {letter: preprocess(letter) for letter in _LETTERS}
        | {" ": preprocess(" a")[:-1]}
    )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark where whitespace starts, a single newline ends, or one of `[!-/]` follows a letter."""
    is_space = words.is_whitespace(data)
    is_letter = words.is_letter(data)
    # Latin-1 letters share their UTF-8 lead byte with the multiplication and division signs.
    is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_punctuation = words.between(data, "!", "/")
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (is_space[1:] & ~is_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    after_multibyte = (
        np.flatnonzero(is_split[2:] & (data[1:] >= 0x80) & ~is_letter[1:]) + 2
    )
    is_split[after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_BLANK_BYTES)]] = (
        False
    )
    is_split[1:-1] |= (
        is_split[:-2] & (data[:-1] == ord("\n")) & (is_letter[1:] | (data[1:] == 0xC3))
    )
    return is_split
