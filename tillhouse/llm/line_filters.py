"""Candidate filters for the line similarity join, applied to each task's posting lists with no false negatives.

The prefix, positional and length filters are from Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). The bitmap filter is from Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins with
Bitwise Operations" (2017).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import splitmix64, lengths_to_offsets, ranges, starts_run
from tillhouse.llm.words import TokenizedTexts

# A posting for one of a line's rarest words. ``size`` is the line's distinct word count and ``position`` is the word's
# rank, rarest first. ``digest`` combines the full 64-bit hashes of all its words, and each flips one of 128 bitmap bits.
POSTING_DTYPE = np.dtype(
    [
        ("token", "<i8"),
        ("doc_id", "<i8"),
        ("line", "<i4"),
        ("size", "<i4"),
        ("position", "<i4"),
        ("digest", "<i8"),
        ("low_bitmap", "<i8"),
        ("high_bitmap", "<i8"),
    ]
)

# A token is a word's frequency level followed by part of its hash, so tokens sort by rarity. The remaining bits of a
# 64-bit sort key hold either the line's index within its slice or its size.
LEVEL_BITS = 6
HASH_BITS = 38
_TOKEN_BITS = LEVEL_BITS + HASH_BITS
_SPARE_BITS = 64 - _TOKEN_BITS

_PROBES_PER_BATCH = 1 << 14
_PAIRS_PER_STEP = 1 << 16


def build_prefix_postings(
    lines: pa.Array,
    doc_ids: np.ndarray,
    line_numbers: np.ndarray,
    frequency_levels: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Build postings for each line's prefix: enough of its rarest words that any two matching lines share one."""
    words = TokenizedTexts(lines)
    hashes = words.hashes
    tokens = frequency_levels[get_counter_index(hashes, len(frequency_levels))].astype(
        np.uint64
    ) << HASH_BITS | hashes >> (64 - HASH_BITS)
    keys, hashes = _deduplicate_words(
        words.owners.view(np.uint64) << _TOKEN_BITS | tokens, hashes
    )
    tokens = keys & ((1 << _TOKEN_BITS) - 1)
    line_indices = (keys >> _TOKEN_BITS).view(np.int64)
    line_starts = np.flatnonzero(starts_run(line_indices))
    sizes = np.diff(line_starts, append=len(keys))

    line_records = np.zeros(len(line_starts), POSTING_DTYPE)
    mixed_hashes = splitmix64(hashes)
    line_records["doc_id"], line_records["line"] = (
        doc_ids[line_indices[line_starts]],
        line_numbers[line_indices[line_starts]],
    )
    line_records["size"], line_records["digest"] = sizes, np.add.reduceat(
        mixed_hashes, line_starts
    )
    in_high_half = mixed_hashes >> 63
    for name, toggle_bits in (
        ("low_bitmap", in_high_half ^ 1),
        ("high_bitmap", in_high_half),
    ):
        line_records[name] = np.bitwise_xor.reduceat(
            toggle_bits << (mixed_hashes & 63), line_starts
        )

    prefix_sizes = sizes - _ceil_multiply(sizes, threshold) + 1
    postings = np.repeat(line_records, prefix_sizes)
    postings["token"], postings["position"] = tokens[
        ranges(line_starts, prefix_sizes)
    ], ranges(0, prefix_sizes)
    return postings


def _deduplicate_words(
    keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sort key, hash) pairs in sorted order. Hashes distinguish words whose tokens collide."""
    order = np.argsort(keys)
    keys, hashes = keys[order], hashes[order]
    is_run_start = starts_run(keys, hashes)
    # Sorting by both key and hash is several times slower, and only needed when tokens collide within a line.
    if not np.array_equal(is_run_start, starts_run(keys)):
        hashes = hashes[np.lexsort((hashes, keys))]
        is_run_start = starts_run(keys, hashes)
    return keys[is_run_start], hashes[is_run_start]


def get_counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    """Map each word hash to a counter index. ``num_counters`` must be a power of two."""
    return (hashes & (num_counters - 1)).view(np.int64)


def is_duplicate_posting(postings: np.ndarray) -> np.ndarray:
    """Return a mask of postings whose line has the same word set as an earlier line in the same posting list."""
    # Include the position so that a line with two colliding tokens is not flagged as a duplicate of itself.
    dedup_keys = (
        postings["digest"]
        + splitmix64(postings["token"]).view(np.int64)
        + postings["position"]
    )
    order = np.argsort(dedup_keys)
    is_run_start = starts_run(dedup_keys[order])
    repeated_rows = order[~is_run_start | ~np.roll(is_run_start, -1)]
    repeated_rows = repeated_rows[
        np.lexsort(
            (
                postings["line"][repeated_rows],
                postings["doc_id"][repeated_rows],
                dedup_keys[repeated_rows],
            )
        )
    ]
    is_duplicate = np.zeros(len(postings), bool)
    is_duplicate[repeated_rows] = ~starts_run(
        dedup_keys[repeated_rows],
        postings["token"][repeated_rows],
        postings["position"][repeated_rows],
    )
    return is_duplicate


@dataclass(frozen=True)
class Candidates:
    """Posting pairs that pass all filters, plus the probes whose search stopped before exhausting their list."""

    probe: np.ndarray
    partner: np.ndarray
    distance: np.ndarray
    unfinished: np.ndarray


class PostingLists:
    """Complete posting lists, each sorted by line size. Postings are identified by their index in the input array."""

    def __init__(self, postings: np.ndarray, list_ids: np.ndarray, threshold: Fraction):
        keys = _pack_list_key(list_ids, postings["size"])
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._threshold = threshold
        self._column = {
            name: postings[name][self._order].astype(np.int64, copy=False)
            for name in POSTING_DTYPE.names
        }

    def search(
        self, is_probe: np.ndarray, limit: int, earlier_only: bool
    ) -> Candidates:
        """Scan each probe's posting list, starting from its own index, until ``limit`` candidates are found.

        Stopping early avoids quadratic cost on large clusters of similar lines.
        """
        probes = np.flatnonzero(is_probe[self._order])
        batches = np.array_split(probes, 1 + len(probes) // _PROBES_PER_BATCH)
        probe, partner, unfinished = map(
            np.concatenate,
            zip(*(self._search(batch, limit, earlier_only) for batch in batches)),
        )
        input_indices = self._order
        return Candidates(
            input_indices[probe],
            input_indices[partner],
            self._distance(probe, partner),
            input_indices[unfinished],
        )

    def _search(
        self, probes: np.ndarray, limit: int, earlier_only: bool
    ) -> tuple[np.ndarray, ...]:
        start, end = self._windows(probes)
        window_sizes = end - start
        scan_start = np.minimum(probes, end)
        remaining = np.full(len(probes), limit)
        is_unfinished = np.zeros(len(probes), bool)
        active = np.flatnonzero(window_sizes > 0)
        num_scanned = 0
        stride = 2
        found_probes = [probes[:0]]
        found_partners = [probes[:0]]
        while len(active):
            stride = max(1, min(2 * stride, _PAIRS_PER_STEP // len(active)))
            counts = np.minimum(window_sizes[active] - num_scanned, stride)
            probe_indices = np.repeat(active, counts)
            partners = -ranges(num_scanned + 1 - scan_start[active], counts)
            partners += window_sizes[probe_indices] * (partners < start[probe_indices])
            hits = self._passing(probes[probe_indices], partners, earlier_only)
            probe_indices = probe_indices[hits]
            partners = partners[hits]

            hit_counts = np.bincount(probe_indices, minlength=len(probes))
            within_limit = (
                np.arange(len(probe_indices))
                - lengths_to_offsets(hit_counts)[probe_indices]
                < remaining[probe_indices]
            )
            found_probes.append(probes[probe_indices[within_limit]])
            found_partners.append(partners[within_limit])
            remaining -= hit_counts
            num_scanned += stride
            has_more = window_sizes[active] > num_scanned
            reached_limit = remaining[active] <= 0
            is_unfinished[active] = (has_more & reached_limit) | (remaining[active] < 0)
            active = active[has_more & ~reached_limit]
        return (
            np.concatenate(found_probes),
            np.concatenate(found_partners),
            probes[is_unfinished],
        )

    def _windows(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range of each probe's list that passes the length filter and the probe's positional filter."""
        sizes = self._column["size"][probes]
        list_ids = self._keys[probes] >> _SPARE_BITS
        overlap_ratio = _min_overlap_ratio(self._threshold)
        max_sizes = (
            sizes - self._column["position"][probes]
        ) * overlap_ratio.denominator // overlap_ratio.numerator - sizes
        start = np.searchsorted(
            self._keys, _pack_list_key(list_ids, _ceil_multiply(sizes, self._threshold))
        )
        return start, np.maximum(
            start,
            np.searchsorted(self._keys, _pack_list_key(list_ids, max_sizes), "right"),
        )

    def _passing(
        self, probes: np.ndarray, partners: np.ndarray, earlier_only: bool
    ) -> np.ndarray:
        """Return the indices of pairs that pass the bitmap filter and the partner's positional filter."""
        size, position, doc_id, line = (
            self._column[name] for name in ("size", "position", "doc_id", "line")
        )
        combined_sizes = size[probes] + size[partners]
        overlap_ratio = _min_overlap_ratio(self._threshold)
        max_overlap = (combined_sizes - self._distance(probes, partners)) >> 1
        bitmap_hits = np.flatnonzero(
            max_overlap * overlap_ratio.denominator
            >= combined_sizes * overlap_ratio.numerator
        )
        probes = probes[bitmap_hits]
        partners = partners[bitmap_hits]
        passes = size[partners] - position[partners] >= _ceil_multiply(
            combined_sizes[bitmap_hits], overlap_ratio
        )
        compare = np.less if earlier_only else np.not_equal
        same_doc = doc_id[partners] == doc_id[probes]
        passes &= np.where(
            same_doc,
            compare(line[partners], line[probes]),
            compare(doc_id[partners], doc_id[probes]),
        )
        return bitmap_hits[passes]

    def _distance(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the bitmap Hamming distance, a lower bound on the size of the word sets' symmetric difference."""
        low = self._column["low_bitmap"].view(np.uint64)
        high = self._column["high_bitmap"].view(np.uint64)
        return np.bitwise_count(low[left] ^ low[right]) + np.bitwise_count(
            high[left] ^ high[right]
        )


def _pack_list_key(list_ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return list_ids.astype(np.uint64) << _SPARE_BITS | np.minimum(
        sizes, (1 << _SPARE_BITS) - 1
    ).astype(np.uint64)


def _min_overlap_ratio(threshold: Fraction) -> Fraction:
    """Return the overlap two sets need to meet the Jaccard threshold, as a fraction of the sum of their sizes."""
    return threshold / (1 + threshold)


def _ceil_multiply(sizes: np.ndarray, ratio: Fraction) -> np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)
