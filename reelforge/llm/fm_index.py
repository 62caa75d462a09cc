"""FM-index (Ferragina and Manzini, 2000) over one shard's texts, with vectorized batch search."""

from collections.abc import Iterator

import numpy as np

from reelforge.llm import arrays

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class _BitVector:
    """Packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = arrays.offsets_of(np.bitwise_count(self._words)).astype(np.int32)
        self.zeros = len(bits) - int(self._ones[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words.take(word_indices) & _LOW_BIT_MASKS.take(positions & 63)
        )
        return self._ones.take(word_indices) + ones_in_word


class WaveletTree:
    """Integer sequence stored as one bit vector per level, using the wavelet matrix layout."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            is_set = values & (1 << bit) != 0
            self._levels.append((bit, _BitVector(is_set)))
            values = np.concatenate([values.compress(~is_set), values.compress(is_set)])

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each value's rank (occurrences before its position) plus a per-value constant."""
        for bit, level in self._levels:
            ones = level.ones_before(positions)
            zeros = positions - ones
            positions = zeros + ((values >> bit) & 1) * (level.zeros + ones - zeros)
        return positions

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty interval, given as two rows: starts and stops."""
        minima = np.zeros(intervals.shape[1], np.int64)
        for bit, level in self._levels:
            ones = level.ones_before(intervals)
            zeros = intervals - ones
            only_ones = zeros[0] == zeros[1]
            minima += only_ones * (1 << bit)
            intervals = np.where(only_ones, level.zeros + ones, zeros)
        return minima


class FmIndex:
    """Index over texts encoded as non-negative integer `symbols`.

    Stores one count per symbol and two wavelet trees: one holds the Burrows-Wheeler transform, and
    the other maps each sorted suffix to its text. The texts and suffix array are not retained.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        concatenated = np.insert(symbols.astype(np.int32) + 1, offsets[1:], 0)
        suffix_array = _build_suffix_array(concatenated)
        text_indices = arrays.offsets_to_row_indices(
            offsets + np.arange(len(offsets))
        ).astype(np.int32)
        self._size = len(concatenated)
        self._transform = WaveletTree(concatenated[suffix_array - 1])
        self._texts = WaveletTree(text_indices[suffix_array])
        cumulative_counts = arrays.offsets_of(np.bincount(concatenated))[:-1]
        alphabet = np.arange(len(cumulative_counts))
        self._shifts = cumulative_counts - self._transform.descend(
            alphabet, np.zeros_like(alphabet)
        )

    def earlier_matches(
        self, symbols: np.ndarray, offsets: np.ndarray, min_length: int
    ) -> Iterator[np.ndarray]:
        """Scan the indexed texts for substrings that also occur in an earlier text.

        Yields arrays with three rows: text indices, starts and stops. The intervals cover exactly
        the symbols in matches of at least `min_length`. Stops that cannot add coverage are skipped.
        """
        text_indices = np.arange(len(offsets) - 1)
        stops = np.diff(offsets)
        while (is_active := stops >= min_length).any():
            text_indices = text_indices[is_active]
            stops = stops[is_active]
            lengths = self.matching_statistics(
                symbols, offsets, text_indices, stops, min_length
            )
            starts = stops - lengths
            yield np.stack([text_indices, starts, stops])[:, lengths >= min_length]
            stops = np.minimum(stops, starts + min_length) - 1

    def matching_statistics(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        text_indices: np.ndarray,
        stops: np.ndarray,
        min_length: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match with an earlier text, ending at each stop.

        Lengths below `min_length` are reported as 0 to avoid locating short matches.
        """
        lengths = np.zeros(len(text_indices), np.int64)
        active_queries = np.arange(len(text_indices))
        intervals = np.repeat([[0], [self._size]], len(text_indices), axis=1)
        length = 0
        ends = offsets[text_indices] + stops
        while len(active_queries):
            length += 1
            symbol = symbols.take(ends[active_queries] - length, mode="clip") + 1
            intervals = (
                self._transform.descend(symbol, intervals) + self._shifts[symbol]
            )
            # One suffix in each interval is the query's self-match.
            has_match = (intervals[1] - intervals[0] > 1) & (
                length <= stops[active_queries]
            )
            active_queries = active_queries[has_match]
            intervals = intervals.compress(has_match, axis=1)
            if length >= min_length:
                has_match = (
                    self._texts.minimum(intervals) < text_indices[active_queries]
                )
                active_queries = active_queries[has_match]
                intervals = intervals.compress(has_match, axis=1)
                lengths[active_queries] = length
        return lengths


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Zeros terminate texts and sort by position."""
    is_terminator = symbols == 0
    ranks = np.where(
        is_terminator, is_terminator.cumsum(), symbols + is_terminator.sum()
    )
    step = 1
    while True:
        keys = ranks << 32
        keys[:-step] += ranks[step:]
        order = np.argsort(keys)
        group_offsets = arrays.run_offsets(keys[order])
        if len(group_offsets) > len(symbols):
            return order
        ranks[order] = arrays.offsets_to_row_indices(group_offsets)
        step *= 2
