"""NumPy idioms that tasks use to work on many rows at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit hashes, with the finalizer of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def starts_run(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it in any of the columns."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def iter_bounded_spans(offsets: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive runs into spans of at most ``budget`` in total length. A longer run gets a span to itself."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + budget, "right")) - 1,
        )
        yield first, end
        first = end


def label_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``count`` nodes, the least node that the edges from ``left`` to ``right`` connect it with."""
    least = np.arange(count)
    while len(left):
        np.minimum.at(least, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := least[least], least):
            least = further
        left, right = least[left], least[right]
        left, right = left[left != right], right[left != right]
    return least


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """The bytes of each row of a matrix, or of each run of a flat array between ``offsets``."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    data = np.ascontiguousarray(values).reshape(-1).view(np.uint8)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and the offsets of its values among them."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_to_matrix(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The matrix that ``binary_rows`` made a column of. It must have at least one row."""
    return flatten_bytes(column)[0].view(dtype).reshape(len(column), -1)
