"""Finds and clusters near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Duplicates are collapsed into one representative per group.
2. Representatives that match in a band of their MinHash signatures become candidates. A sequential Bayesian test
   compares their signatures and prunes pairs that are very unlikely to reach the threshold.
3. The remaining pairs form connected components (``hood``). Only their texts are shuffled and verified exactly.

LSH buckets and components are split into blocks, which are compared one pair (a tile) at a time. Document pairs are
only materialized within tasks, which emit link counts and just enough links to keep each cluster connected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.arrays import (
    to_binary_array,
    label_connected_components,
    binary_to_matrix,
    starts_run,
)
from tillhouse.llm.corpus import threshold_to_fraction, deduplicate_by_id, select_texts
from tillhouse.llm.key_filter import KeyFilter
from tillhouse.llm.minhash import (
    PruningTest,
    compute_band_keys,
    compute_minhashes,
    compute_shingle_hashes,
)
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    write_and_reload,
    workspace,
)
from tillhouse.llm.words import text_slices
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import Folder

_TILE_KEYS = ["low_block", "high_block"]
_SHINGLES_PER_BLOCK = 1 << 20
_SHINGLES_PER_MATMUL = 2048

# Called with a tile's rows, the left and right row indices of each link, and the links' similarities.
LinkFormatter = Callable[[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray], Columns]


@dataclass(frozen=True)
class JaccardJoin:
    """A configurable Jaccard similarity self-join. Every link is verified, so there are no false positives.

    With the defaults, a pair exactly at the threshold is missed by LSH banding with probability 3e-6 and dropped by
    the pruning test with probability about 5e-5. Both false negative rates fall sharply as similarity increases.

    Texts are lowercased and tokenized on ASCII whitespace. Null and empty texts are duplicates of each other. Rows
    with a null id are dropped, and rows with the same id are deduplicated to the maximum text.
    Other columns are ignored, and empty input produces an empty result.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 32
    values_per_band: int = 5
    tolerance: float = 1e-5
    block_size: int = 512

    def classes(self, docs: DataFrame) -> DataFrame:
        """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each document.

        A class is a connected component of links, identified by its lowest id; that document is marked ``kept``.
        ``n_links`` counts the other documents whose similarity to this one meets the threshold, including duplicates.
        """
        with workspace(docs.sparkSession) as scratch:
            signatures, texts, tiles = self._tiles(docs, scratch)
            linked = scratch.stage(
                self._verified(
                    tiles, _summarize_links, "text_id long, root long, n_links long"
                )
            )
            roots = connected_components(
                linked.select("text_id", "root"), scratch
            ).toDF("text_id", "root")
            counts = (
                linked.groupBy("text_id")
                .agg(F.sum("n_links").alias("n_links"))
                .join(roots, "text_id", "left")
            )
            text_classes = texts.join(counts, "text_id", "left").select(
                "digest",
                coalesce("root", "text_id").alias("class_id"),
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
            return write_and_reload(
                _expand_to_duplicates(text_classes, signatures).withColumn(
                    "kept", col("class_id") == col("doc_id")
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return similar text pairs (``left_id``, ``right_id``, ``jaccard``) and a ``doc_id`` to ``text_id`` mapping.

        A text's id is the lowest id among its duplicates. Output is quadratic in the size of a near-duplicate group.
        """
        with workspace(docs.sparkSession) as scratch:
            signatures, texts, tiles = self._tiles(docs, scratch)
            links = self._verified(
                tiles, _list_links, "left_id long, right_id long, jaccard double"
            )
            return write_and_reload(links), write_and_reload(
                _expand_to_duplicates(texts.select("digest", "text_id"), signatures)
            )

    def _tiles(
        self, docs: DataFrame, scratch: Folder
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the document signatures, the distinct texts, and the texts to verify, replicated into tiles."""
        docs = deduplicate_by_id(select_texts(docs))
        signatures = scratch.stage(self._signed(docs))
        texts = scratch.stage(
            signatures.groupBy("digest", "n_shingles", "signature").agg(
                F.min("doc_id").alias("text_id"), count("*").alias("copies")
            )
        )

        candidates = scratch.stage(
            self._candidates(texts.select("text_id", "signature"), scratch)
        )
        non_roots = connected_components(self._survivors(candidates), scratch).toDF(
            "text_id", "hood"
        )
        components = non_roots.union(non_roots.select("hood", "hood").distinct())
        components = scratch.stage(
            components.join(texts.select("text_id", "copies", "n_shingles"), "text_id")
        )

        filtered_docs = KeyFilter(components.select("text_id")).thin_out(
            docs.withColumnRenamed("doc_id", "text_id"), "text_id"
        )
        assignments = self._placed(
            components, candidates.select("text_id", "bucket"), scratch
        )
        tiles = _replicate_to_tiles(
            filtered_docs.join(assignments.hint("shuffle_hash"), "text_id"),
            col("others"),
        )
        return signatures, texts, tiles.drop("others")

    def _signed(self, docs: DataFrame) -> DataFrame:
        def compute_signatures(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                for row_slice, texts in text_slices(batch["text"]):
                    shingles, offsets = compute_shingle_hashes(
                        texts, self.words_per_shingle
                    )
                    minhashes = compute_minhashes(
                        shingles, offsets, self.bands * self.values_per_band
                    )
                    yield {
                        "doc_id": batch["doc_id"][row_slice],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles[start:end])
                            for start, end in pairwise(offsets)
                        ],
                        "n_shingles": np.diff(offsets),
                        "signature": to_binary_array(minhashes.astype(np.uint8)),
                    }

        return map_batches(
            docs,
            compute_signatures,
            "doc_id long, digest binary, n_shingles long, signature binary",
        )

    def _candidates(self, texts: DataFrame, scratch: Folder) -> DataFrame:
        """Return one row per text and potentially shared LSH ``bucket``, with the bucket's number of ``blocks``."""

        def compute_buckets(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                yield {
                    "bucket": compute_band_keys(
                        binary_to_matrix(batch["signature"], np.uint8), self.bands
                    ).ravel()
                }

        sizes = (
            map_batches(texts, compute_buckets, "bucket long")
            .groupBy("bucket")
            .count()
            .filter("count > 1")
        )
        shared = scratch.stage(
            sizes.select("bucket", ceil(col("count") / self.block_size).alias("blocks"))
        )
        bucket_filter = KeyFilter(shared.select("bucket"))

        def emit_candidates(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                buckets = compute_band_keys(
                    binary_to_matrix(batch["signature"], np.uint8), self.bands
                )
                rows, bands = np.nonzero(bucket_filter.may_contain(buckets))
                yield {"bucket": buckets[rows, bands]} | {
                    name: batch[name].take(rows) for name in batch.column_names
                }

        candidates = map_batches(
            texts, emit_candidates, "bucket long, text_id long, signature binary"
        )
        return lookup_join(
            candidates, scratch.stage(shared.filter("blocks > 1")), "bucket"
        ).fillna(1, ["blocks"])

    def _survivors(self, candidates: DataFrame) -> DataFrame:
        """Prune candidate pairs and return enough edges to preserve the connected components of the remaining pairs."""
        test = PruningTest.design(
            self.bands * self.values_per_band, self.threshold, self.tolerance
        )

        def prune(rows: pa.RecordBatch) -> Iterator[Columns]:
            tile_ids = np.cumsum(
                starts_run(*(rows[name].to_numpy() for name in ("bucket", *_TILE_KEYS)))
            )
            left, right = _find_spanning_pairs(
                tile_ids,
                _assign_join_sides(rows),
                binary_to_matrix(rows["signature"], np.uint8),
                test,
            )
            ids, nodes = np.unique(rows["text_id"].to_numpy(), return_inverse=True)
            roots = ids[label_connected_components(len(ids), nodes[left], nodes[right])]
            yield {"text_id": ids[ids != roots], "root": roots[ids != roots]}

        blocked = candidates.withColumn("block", pmod(xxhash64("text_id"), "blocks"))
        tiles = _replicate_to_tiles(blocked, sequence(lit(0), col("blocks") - 1)).drop(
            "blocks"
        )
        return map_groups(
            tiles,
            ["bucket", *_TILE_KEYS],
            prune,
            "text_id long, root long",
            order=["text_id"],
            several=True,
        )

    def _placed(
        self, components: DataFrame, candidates: DataFrame, scratch: Folder
    ) -> DataFrame:
        """Assign each text a ``block`` within its component, and list the blocks holding its candidates in ``others``.

        In a long chain of similar texts, this replicates each text to a few tiles rather than all of them.
        """
        num_blocks = ceil(
            greatest(
                count("*") / self.block_size, F.sum("n_shingles") / _SHINGLES_PER_BLOCK
            )
        )
        with_counts = lookup_join(
            components,
            components.groupBy("hood").agg(num_blocks.alias("blocks")),
            "hood",
            "inner",
        )
        assigned = scratch.stage(
            with_counts.withColumn("block", pmod(xxhash64("text_id"), "blocks"))
        )
        members = scratch.stage(
            candidates.join(assigned.filter("blocks > 1"), "text_id")
        )
        bucket_blocks = members.groupBy("bucket", "hood").agg(
            collect_set("block").alias("others")
        )
        block_union = array_distinct(flatten(collect_list("others"))).alias("others")
        targets = (
            lookup_join(members, bucket_blocks, ["bucket", "hood"], "inner")
            .groupBy("text_id")
            .agg(block_union)
        )
        target_blocks = coalesce("others", array("block")).alias("others")
        return assigned.join(targets, "text_id", "left").select(
            "text_id", "copies", "hood", "block", target_blocks
        )

    def _verified(
        self, tiles: DataFrame, format_links: LinkFormatter, schema: str
    ) -> DataFrame:
        ratio = threshold_to_fraction(self.threshold)

        def verify(rows: pa.RecordBatch) -> Iterator[Columns]:
            intersections, sizes = _count_shared_shingles(
                rows["text"], self.words_per_shingle
            )
            unions = sizes[:, None] + sizes - intersections
            sides = _assign_join_sides(rows)
            is_link = (
                intersections * ratio.denominator >= unions * ratio.numerator
            ) & (sides[:, None] != sides)
            left, right = np.nonzero(np.triu(is_link))
            yield format_links(
                rows, left, right, intersections[left, right] / unions[left, right]
            )

        return map_groups(
            tiles, ["hood", *_TILE_KEYS], verify, schema, order=["text_id"]
        )


def _expand_to_duplicates(text_results: DataFrame, signatures: DataFrame) -> DataFrame:
    return lookup_join(
        signatures.select("doc_id", "digest"), text_results, "digest", "inner"
    ).drop("digest")


def _replicate_to_tiles(rows: DataFrame, other_blocks: Column) -> DataFrame:
    """Replicate each row to every tile that pairs its ``block`` with one of ``other_blocks``."""
    tile_columns = {
        "low_block": least("block", "other"),
        "high_block": greatest("block", "other"),
    }
    return (
        rows.withColumn("other", explode(other_blocks))
        .withColumns(tile_columns)
        .drop("other")
    )


def _assign_join_sides(rows: pa.RecordBatch) -> np.ndarray:
    """Label rows so that two rows in a tile have different labels if and only if they should be compared there."""
    is_within_block = rows["low_block"].to_numpy() == rows["high_block"].to_numpy()
    return np.where(is_within_block, np.arange(len(rows)), rows["block"].to_numpy())


def _find_spanning_pairs(
    tile_ids: np.ndarray, sides: np.ndarray, signatures: np.ndarray, test: PruningTest
) -> tuple[np.ndarray, np.ndarray]:
    """Find a spanning forest of the pairs that pass the pruning test, vectorized across tiles.

    Each iteration tests a tile's first row (the pivot) against rows in other components, then removes it. A tile is
    finished once its remaining rows are connected, which takes one or two iterations for near-duplicates.
    """
    rows = np.arange(len(tile_ids))
    components = rows.copy()
    left = [rows[:0]]
    right = [rows[:0]]
    while len(rows):
        is_pivot = starts_run(tile_ids[rows])
        tile_indices = np.cumsum(is_pivot) - 1
        pivots = rows[is_pivot][tile_indices]
        is_disconnected = components[rows] != components[pivots]
        candidates = np.flatnonzero(is_disconnected & (sides[rows] != sides[pivots]))
        matches = candidates[
            test.survivors(signatures, pivots[candidates], rows[candidates])
        ]
        matches = matches[np.unique(components[rows[matches]], return_index=True)[1]]
        left.append(pivots[matches])
        right.append(rows[matches])
        should_merge = np.isin(components[rows], components[rows[matches]])
        components[rows[should_merge]] = components[pivots[should_merge]]
        is_active = np.bincount(tile_indices, is_disconnected & ~should_merge) > 0
        rows = rows[is_active[tile_indices] & ~is_pivot]
    return np.concatenate(left), np.concatenate(right)


def _count_shared_shingles(
    texts: pa.Array, words_per_shingle: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set intersection size for each pair of different texts, and each text's set size."""
    shingles, offsets = compute_shingle_hashes(texts, words_per_shingle)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))[order]
    is_distinct = starts_run(shingles, text_indices)
    is_new_shingle = starts_run(shingles[is_distinct])
    text_indices = text_indices[is_distinct]
    sizes = np.bincount(text_indices)

    is_shared = ~is_new_shingle | ~np.roll(is_new_shingle, -1)
    columns = np.cumsum(is_new_shingle[is_shared]) - 1
    text_indices = text_indices[is_shared]
    intersections = np.zeros((len(texts), len(texts)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(starts_run(columns // _SHINGLES_PER_MATMUL)), len(columns)]
    ):
        has_shingle = np.zeros(
            (len(texts), columns[end - 1] - columns[start] + 1), np.float32
        )
        has_shingle[text_indices[start:end], columns[start:end] - columns[start]] = 1
        intersections += (has_shingle @ has_shingle.T).astype(np.int64)
    return intersections, sizes


def _summarize_links(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> Columns:
    ids = rows["text_id"].to_numpy()
    copies = rows["copies"].to_numpy()
    counts = (
        np.bincount(left, copies[right], len(ids))
        + np.bincount(right, copies[left], len(ids))
    ).astype(np.int64)
    roots = ids[label_connected_components(len(ids), left, right)]
    has_links = counts > 0
    return {
        "text_id": ids[has_links],
        "root": roots[has_links],
        "n_links": counts[has_links],
    }


def _list_links(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, similarities: np.ndarray
) -> Columns:
    return {
        "left_id": rows["text_id"].take(left),
        "right_id": rows["text_id"].take(right),
        "jaccard": similarities,
    }
