"""Tests for the one-bit quantized index, using brute-force search as the reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import table, with_conflicting_columns
from tillhouse.llm.queries import nearest_embeddings
from tillhouse.llm.vector_search import OneBitIndex, Quantizer, ShardSearch

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    rows: list, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> float:
    vectors_by_id = dict(zip(ids, vectors))
    expected = set()
    for query_id in query_ids:
        ranked_ids = ids[
            np.lexsort((ids, -(vectors * vectors_by_id[query_id]).sum(axis=1)))
        ]
        expected |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:k]
        }
    assert len(rows) == len(expected)
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert all(
        math.isclose(
            row.score,
            vectors_by_id[row.query_id] @ vectors_by_id[row.vec_id],
            rel_tol=1e-12,
        )
        for row in rows
    )
    return len(expected & {(row.query_id, row.vec_id) for row in rows}) / len(expected)


def test_recall_on_sample_embeddings(spark, data_dir):
    embeddings = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.array(embeddings["embedding"].to_pylist())
    rows = nearest_embeddings(spark, str(data_dir / "sf0.1")).collect()
    assert compute_recall(rows, ids, vectors, ids[ids % 20 == 0], 20) >= 0.99


def test_recall_across_shards_with_varying_norms_offset_centroid_and_duplicates(spark):
    rng = np.random.default_rng(6)
    ids = np.arange(900)
    vectors = rng.standard_normal((900, 24)) * rng.lognormal(0, 0.5, (900, 1)) + 3
    vectors[::3] = 1.2 * vectors[0]
    vectors_df = table(spark, list(zip(ids.tolist(), vectors.tolist())), SCHEMA)

    result_df = OneBitIndex.build(vectors_df).search(
        vectors_df.filter("vec_id < 50"), 10, shard_rows=200, block_rows=20
    )

    assert compute_recall(result_df.collect(), ids, vectors, ids[:50], 10) >= 0.99


@pytest.mark.parametrize("count", [0, 200])
def test_saved_index_returns_same_results_in_new_session(spark, tmp_path, count):
    vectors = list(
        enumerate(np.random.default_rng(8).standard_normal((count, 16)).tolist())
    )
    index = OneBitIndex.build(table(spark, vectors, SCHEMA))
    new_session = spark.newSession()
    index.save(tmp_path / "index")

    actual = (
        OneBitIndex.load(new_session, tmp_path / "index")
        .search(table(new_session, vectors, SCHEMA), 3)
        .collect()
    )

    assert len(actual) == 3 * count and sorted(actual) == sorted(
        index.search(table(spark, vectors, SCHEMA), 3).collect()
    )


def test_estimates_are_unbiased_within_bounds_and_prune_most_rerank_candidates():
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((5000, 64)) + 1
    queries = rng.standard_normal((40, 64)) + 1
    quantizer = Quantizer.around(vectors.mean(axis=0), 256, seed=0)
    columns = {
        "vec_id": np.arange(5000),
        "embedding": vectors.tolist(),
        **quantizer.encode(vectors),
    }
    shard = ShardSearch(quantizer, pa.record_batch(columns))

    estimates, deviations = shard.estimate(queries)

    errors = (estimates - queries @ vectors.T) / deviations
    assert errors.mean() == pytest.approx(0, abs=0.02) and errors.std() <= 1
    assert shard.worth_reranking(np.full(40, -1), queries, 10, 2.5).mean() < 0.05


def test_search_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors = [
        (3, [1.0, 0.0]),
        (2, [1.0]),
        (1, [1.0, 5.0]),
        (1, [1.0, 5.0]),
        (None, [9.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(table(spark, vectors, SCHEMA))

    actual = sorted(OneBitIndex.build(vectors_df).search(vectors_df, 20).collect())

    assert actual == [
        (1, 1, 2, 1),
        (1, 2, 3, 1),
        (2, 1, 1, 1),
        (2, 2, 3, 1),
        (3, 1, 1, 1),
        (3, 2, 2, 1),
    ]


def test_search_with_identical_vectors(spark):
    vectors_df = table(spark, [(n, [0.1, 0.7]) for n in range(50)], SCHEMA)
    result_df = OneBitIndex.build(vectors_df).search(vectors_df.filter("vec_id = 1"), 3)
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]
