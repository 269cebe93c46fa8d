"""Vectorized NumPy operations over Arrow buffers, for processing row batches within a task.

Variable-length rows are stored as a flat array of values plus ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(
    values: np.ndarray, within: np.ndarray | None = None
) -> np.ndarray:
    """Return the offsets of runs of equal values, also splitting at the ``within`` offsets."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    if within is not None:
        is_boundary[within] = True
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. A larger item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    max_bytes: int,
    row_overhead: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``column`` each, to bound working memory."""
    for batch in batches:
        for row_slice in slice_by_size(
            byte_lengths(batch[column]) + row_overhead, max_bytes
        ):
            yield batch[row_slice]


def unpack_binary(
    array: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary array. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of ``values``, split into rows at ``offsets``."""
    offset_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data_buffer]
    )


def unpack_lists(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list array. Nulls become empty rows."""
    lengths = pc.list_value_length(array).fill_null(0).to_numpy()
    return pc.list_flatten(array).to_numpy(), lengths_to_offsets(lengths)


def pack_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    return pack_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the 8-byte window at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(counts)
    remaining = np.repeat(ends - starts + 8 * offsets[:-1], counts) - 8 * np.arange(
        offsets[-1]
    )
    chunks = sliding_uint64(data)[np.repeat(ends, counts) - remaining]
    chunks <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    chunks += remaining.view(np.uint64) * GOLDEN_RATIO_64
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(chunks))])
    return np.diff(prefix_sums[offsets])


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the lowest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
