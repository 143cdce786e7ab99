"""Maximum inner product search over randomly rotated one-bit codes.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound" (2024). Each vector
is encoded as the signs of its rotated residual from the centroid. The code and three scalars give an unbiased estimate
of any inner product with an error bound. Only vectors whose upper bound reaches the current top k are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.window import Window

from tillhouse.llm.arrays import to_binary_array, binary_to_matrix, ranges
from tillhouse.llm.corpus import deduplicate_by_id
from tillhouse.llm.model_files import load_model, save_model
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    write_and_reload,
)
from tillhouse.sources.folders import Folder

_INDEX_SCHEMA = "vec_id long, embedding array<double>, code binary, scale double, shift double, spread double"
_QUANTIZER_FILE = "quantizer.npz"

# Number of array elements (estimates, or components of vectors being reranked) a task holds in memory at once.
_CELLS_PER_STEP = 1 << 20


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer. ``centre`` is the index's centroid, and ``rotation`` maps to one dimension per code bit."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> Quantizer:
        bits = 64 * math.ceil(max(len(centre), min_bits, 1) / 64)
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, len(centre)))
        )
        return cls(centre, rotation.T)

    def as_matrix(self, vectors: pa.Array) -> np.ndarray:
        """Stack vectors as matrix rows, zero-padding or truncating them to the index's dimension."""
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), max(lengths.max(), len(self.centre))))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : len(self.centre)]

    def encode(self, vectors: np.ndarray) -> Columns:
        """Encode each vector as a bit-packed ``code`` and the scalars needed to estimate inner products.

        ``<q, v>`` is estimated as ``<q, centre> + shift + scale * <rotated, signs>``, where ``rotated`` is the rotated
        ``q - centre``. The standard error is at most ``spread * |q - centre|``.
        """
        bits = self.rotation.shape[1]
        norms, directions = self.rotate(vectors)
        # Cosine similarity between a direction and its code. Undefined, and not needed, for a vector at the centroid.
        cosines = np.where(
            norms > 0, np.abs(directions).sum(axis=1) / math.sqrt(bits), 1
        )
        return {
            "code": to_binary_array(np.packbits(directions > 0, axis=1)),
            "scale": norms / (cosines * math.sqrt(bits)),
            "shift": (vectors - self.centre) @ self.centre,
            "spread": norms
            * np.sqrt(np.maximum(1 - cosines**2, 0) / (bits - 1))
            / cosines,
        }

    def rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norm and the rotated unit direction of each vector's residual from the centroid."""
        residuals = vectors - self.centre
        norms = np.linalg.norm(residuals, axis=1)
        return norms, residuals / np.where(norms > 0, norms, 1)[:, None] @ self.rotation


@dataclass(frozen=True)
class OneBitIndex:
    """A materialized table of vectors and their codes, with the quantizer that encoded them."""

    rows: DataFrame
    quantizer: Broadcast

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> OneBitIndex:
        """Index all valid (``vec_id``, ``embedding``) rows, using one bit per dimension and at least ``min_bits``.

        The centroid is the mean of all rows. The amount of data collected and broadcast depends only on the dimension.
        """
        vectors = filter_valid_vectors(vectors)
        components = vectors.select(posexplode("embedding").alias("position", "value"))
        means = components.groupBy("position").agg(avg("value")).collect()
        centre = np.array([mean for _, mean in sorted(means)])
        quantizer = vectors.sparkSession.sparkContext.broadcast(
            Quantizer.around(centre, min_bits, seed)
        )

        def encode_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                codes = quantizer.value.encode(
                    quantizer.value.as_matrix(batch["embedding"])
                )
                yield {
                    "vec_id": batch["vec_id"],
                    "embedding": batch["embedding"],
                    **codes,
                }

        return cls(
            write_and_reload(map_batches(vectors, encode_batches, _INDEX_SCHEMA)),
            quantizer,
        )

    def save(self, path: str) -> None:
        """Atomically write the index to a new folder."""
        target = Folder(self.rows.sparkSession, str(path)).absolute()
        with target.parent.adding(target.name) as staging:
            staging.write_rows("rows", self.rows)
            save_model(self.quantizer.value, (staging / _QUANTIZER_FILE).path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OneBitIndex:
        """Load an index written by ``save``."""
        folder = Folder(spark, str(path)).absolute()
        quantizer = load_model(Quantizer, (folder / _QUANTIZER_FILE).path)
        return cls(folder.read_rows("rows"), spark.sparkContext.broadcast(quantizer))

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        confidence: float = 2.5,
        shard_rows: int = 32_768,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each valid query.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. The row with the query's own id is
        excluded, and ties are broken by lowest id. A vector is reranked unless its estimate is more than
        ``confidence`` standard errors below the k-th best exact score.

        Each task holds about ``shard_rows`` indexed vectors and ``block_rows`` queries, so neither side needs to fit in
        memory. Rows are hash-partitioned by id, so duplicate vectors cause no skew. Empty input gives an empty result.
        """
        queries = filter_valid_vectors(queries)
        quantizer = self.quantizer
        num_shards = max(1, math.ceil(self.rows.count() / shard_rows))
        num_blocks = max(1, math.ceil(queries.count() / block_rows))
        index_df = self.rows.withColumn("shard", _hash_shard_id(num_shards)).withColumn(
            "block", _explode_shard_ids(num_blocks)
        )
        query_df = queries.withColumn("block", _hash_shard_id(num_blocks)).withColumn(
            "shard", _explode_shard_ids(num_shards)
        )

        def search_group(rows: pa.RecordBatch) -> Iterator[Columns]:
            shard = rows.filter(rows["code"].is_valid())
            block = rows.filter(rows["code"].is_null())
            if len(shard) and len(block):
                yield from ShardSearch(quantizer.value, shard).nearest(
                    block, k, confidence
                )

        combined = index_df.unionByName(query_df, allowMissingColumns=True)
        schema = "query_id long, vec_id long, score double"
        candidates = map_groups(
            combined, ["shard", "block"], search_group, schema, order=["vec_id"]
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for the rows that are valid for search.

    Drops rows with a null id, and vectors that are null, empty, all zero or contain a null or non-finite component.
    For duplicate ids, the greatest vector is kept. Short vectors are treated as zero-padded.
    """
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return deduplicate_by_id(
        vectors.filter(is_finite & exists("embedding", lambda value: value != 0)),
        "vec_id",
    )


class ShardSearch:
    """In-memory search over one index shard within a task."""

    def __init__(self, quantizer: Quantizer, shard: pa.RecordBatch):
        self._quantizer = quantizer
        self._ids = shard["vec_id"].to_numpy()
        self._vectors = quantizer.as_matrix(shard["embedding"])
        self._signs = (
            np.unpackbits(binary_to_matrix(shard["code"], np.uint8), axis=1)
            .astype(np.float32)
            .T
            * 2
            - 1
        )
        self._scale, self._shift, self._spread = (
            shard[name].to_numpy() for name in ("scale", "shift", "spread")
        )

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the inner product and its standard error for each (query, vector) pair, using only the codes."""
        norms, directions = self._quantizer.rotate(queries)
        estimates = (directions.astype(np.float32) @ self._signs) * self._scale
        estimates *= norms[:, None]
        estimates += self._shift
        estimates += (queries @ self._quantizer.centre)[:, None]
        return estimates, np.outer(norms, self._spread)

    def nearest(
        self, block: pa.RecordBatch, k: int, confidence: float
    ) -> Iterator[Columns]:
        chunk_size = max(1, _CELLS_PER_STEP // len(self._ids))
        for start in range(0, len(block), chunk_size):
            chunk = block.slice(start, chunk_size)
            query_ids = chunk["vec_id"].to_numpy()
            queries = self._quantizer.as_matrix(chunk["embedding"])
            query_idx, vec_idx = np.nonzero(
                self.worth_reranking(query_ids, queries, k, confidence)
            )
            scores = self._exact(queries, query_idx, vec_idx)
            order = np.lexsort((self._ids[vec_idx], -scores, query_idx))
            top_k = order[ranges(0, np.bincount(query_idx)) < k]
            yield {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": self._ids[vec_idx[top_k]],
                "score": scores[top_k],
            }

    def worth_reranking(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> np.ndarray:
        """Return a mask of vectors that could beat the lowest exact score among each query's top ``k`` estimates."""
        is_not_self = query_ids[:, None] != self._ids
        if len(self._ids) <= k:
            return is_not_self
        estimates, std_errors = self.estimate(queries)
        estimates[~is_not_self] = -np.inf
        top_k = np.argpartition(estimates, -k, axis=1)[:, -k:]
        query_idx = np.repeat(np.arange(len(queries)), k)
        threshold = (
            self._exact(queries, query_idx, top_k.ravel()).reshape(-1, k).min(axis=1)
        )
        # The tolerance stops rounding from pruning a vector when the error bound is zero, as with identical vectors.
        is_candidate = (
            estimates + confidence * std_errors
            >= (threshold - 1e-9 * np.abs(threshold))[:, None]
        )
        is_candidate[query_idx, top_k.ravel()] = True
        return is_candidate & is_not_self

    def _exact(
        self, queries: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
    ) -> np.ndarray:
        num_chunks = 1 + len(query_idx) * queries.shape[1] // _CELLS_PER_STEP
        pairs = zip(
            np.array_split(query_idx, num_chunks), np.array_split(vec_idx, num_chunks)
        )
        return np.concatenate(
            [
                (queries[left] * self._vectors[right]).sum(axis=1)
                for left, right in pairs
            ]
        )


def _hash_shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")


def _explode_shard_ids(num_shards: int) -> Column:
    return explode(sequence(lit(0), lit(num_shards - 1)))
