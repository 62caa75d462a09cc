"""Task-local ragged arrays, stored as flat values plus `offsets` marking the start of each row."""

import numpy as np
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, ..., start + length - 1`."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row in double precision. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=np.float64
    )
    return sums


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def unpack_binary(
    array: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy `dtype` view of an Arrow string or binary array, plus row offsets."""
    if not len(array):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = array.buffers()
    is_large = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
        array.type
    )
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, array.offset + len(array) + 1
    )
    offsets = offsets[array.offset :].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the raw bytes of each row into an Arrow binary array."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_lists(array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list array into values and offsets, treating null lists as empty."""
    lengths = array.value_lengths().fill_null(0).to_numpy()
    return array.flatten().to_numpy(zero_copy_only=False), offsets_of(lengths)


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pack_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def read_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice."""
    words = read_uint64_windows(data)
    lengths = stops - starts
    heads = words[starts] & BYTE_MASKS.take(lengths, mode="clip")
    hashes = mix(heads + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

    long_slices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_slices] - 1) // 8
    byte_offsets = 8 * concat_ranges(1, tail_counts)
    masks = BYTE_MASKS.take(
        np.repeat(lengths[long_slices], tail_counts) - byte_offsets, mode="clip"
    )
    tails = words[np.repeat(starts[long_slices], tail_counts) + byte_offsets] & masks
    tails = mix(tails - byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_slices] += np.add.reduceat(tails, offsets_of(tail_counts)[:-1])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` hashes starting at each position, zero-padding past the end."""
    window_hashes = hashes.copy()
    for step in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-step] += hashes[step:]
    return window_hashes
