"""Vectorized tokenization and word hashing, operating directly on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.arrays import (
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
    iter_bounded_spans,
)

# Bytes of text per slice, small enough for the derived arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Words up to this length are hashed in vectorized eight-byte chunks; longer words are hashed individually.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Split a column on row boundaries, yielding each row slice with its texts. Nulls become empty strings."""
    texts = texts.fill_null("")
    for start, end in iter_bounded_spans(
        lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1), max_bytes
    ):
        yield slice(start, end), texts[start:end]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


class TokenizedTexts:
    """A batch of texts split into words on runs of ASCII whitespace.

    Word ``i`` is the ``lengths[i]`` bytes of ``data`` starting at ``starts[i]``. Text ``t`` has ``counts[t]`` words,
    starting at word index ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_starts = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, space)
        )
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        self.data = np.concatenate([data, np.zeros(8, np.uint8)])
        self.starts = boundaries[0::2].copy()
        self.lengths = boundaries[1::2] - self.starts
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across processes."""
        hashes = splitmix64(self.heads(8))
        long_idx = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = self.lengths[long_idx] - offset
            hashes[long_idx] = splitmix64(
                hashes[long_idx]
                ^ self._number_at(
                    self.starts[long_idx] + offset, np.minimum(remaining, 8)
                )
            )
            long_idx = long_idx[remaining > 8]
        spans = zip(self.starts[long_idx].tolist(), self.lengths[long_idx].tolist())
        hashes[long_idx] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[i : i + n]) for i, n in spans),
            np.uint64,
        )
        return hashes + self.lengths.view(np.uint64) * 0x9E3779B97F4A7C15

    def heads(self, num_bytes: int) -> np.ndarray:
        """Return the first ``num_bytes`` bytes (at most eight) of each word, packed into a uint64."""
        return self._number_at(self.starts, np.minimum(self.lengths, num_bytes))

    def _number_at(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[starts] & _PREFIX_BYTE_MASKS[lengths]
