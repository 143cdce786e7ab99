"""Test the Jaccard join against a brute-force reference, and Bayesian pruning against its stated probabilities."""

from __future__ import annotations

import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import NO_BROADCAST
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_on_whitespace,
)
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.minhash import (
    PruningTest,
    compute_match_posterior,
    compute_minhashes,
    compute_shingle_hashes,
)


def shingles(text: str | None) -> set[tuple]:
    words = tokenize_on_whitespace(text and text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_similar_pairs(docs: list[tuple]) -> dict[tuple, float]:
    pairs = combinations(sorted((doc_id, shingles(text)) for doc_id, text in docs), 2)
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in pairs
        if 5 * len(x & y) >= 4 * len(x | y)
    }


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    """Build near-threshold variants, duplicates, a sliding-window chain, a pair at exactly 0.8 and a shared passage."""
    rng = random.Random(2)
    originals = [generate_text(rng, size) for size in (30, 100, 200, 5000)]
    passage = generate_text(rng, 60)
    chain_text = generate_text(rng, 400)
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 1 + text.count(" ") // 35))
        for text in originals
        for _ in range(20)
    ]
    texts += [originals[1], originals[1].upper().replace(" ", "\n ")] * 15
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        *(f"{generate_text(rng, 30)} {passage}" for _ in range(30)),
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize("block_size", [512, 6])
def test_clusters_and_link_counts_match_brute_force(
    block_size, side_by_side, session_with, docs
):
    pairs = brute_force_similar_pairs(docs)
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for left, right in pairs:
        merged = clusters[left] | clusters[right]
        clusters |= dict.fromkeys(merged, merged)
    expected = [
        (
            doc_id,
            min(cluster),
            sum(doc_id in pair for pair in pairs),
            doc_id == min(cluster),
        )
        for doc_id, cluster in clusters.items()
    ]

    def check(block_size):
        df = with_conflicting_columns(
            table(session_with(NO_BROADCAST if block_size < 512 else {}), docs)
        )
        edge_case_df = df.limit(5).union(
            df.filter("text IS NULL").replace(
                df.filter("text IS NULL").first()[0], None
            )
        )
        assert sorted(
            JaccardJoin(block_size=block_size).classes(df.union(edge_case_df)).collect()
        ) == sorted(expected)

    side_by_side(check)


def test_representative_pairs_match_brute_force(spark, docs):
    pairs_df, members_df = JaccardJoin(block_size=10).pairs(table(spark, docs))

    representative_by_id = dict(members_df.collect())
    texts = dict(docs)
    assert all(
        shingles(texts[doc_id]) == shingles(texts[representative_by_id[doc_id]])
        for doc_id in texts
    )
    expected = brute_force_similar_pairs(
        [(doc_id, texts[doc_id]) for doc_id in set(representative_by_id.values())]
    )
    assert sorted(pairs_df.collect()) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_minhash_match_rate_approximates_jaccard_similarity():
    rng = random.Random(3)
    texts = [original := generate_text(rng, 500), apply_random_edits(rng, original, 40)]
    left_shingles, right_shingles = map(shingles, texts)
    left, right = compute_minhashes(*compute_shingle_hashes(pa.array(texts), 5), 4000)
    assert np.mean(left == right) == pytest.approx(
        len(left_shingles & right_shingles) / len(left_shingles | right_shingles),
        abs=0.025,
    )


def test_posterior_matches_beta_distribution():
    # Given m matches in n hashes, P(similarity > t) equals P(X <= m) for X ~ Binomial(n + 1, t).
    expected = np.cumsum(
        [math.comb(33, m) * 0.8**m * 0.2 ** (33 - m) for m in range(33)]
    )
    np.testing.assert_allclose(compute_match_posterior(0.8, 32), expected, atol=0.01)


@pytest.mark.parametrize(
    ("similarity", "least", "most"), [(0.8, 0.9998, 1), (0.5, 0, 0.001)]
)
def test_pruning_keeps_similar_and_drops_dissimilar_pairs(similarity, least, most):
    rng, pair_count = np.random.default_rng(4), 50_000
    left, unrelated = rng.integers(0, 256, (2, pair_count, 160), np.uint8)
    right = np.where(rng.random(left.shape) < similarity, left, unrelated)

    candidates = PruningTest.design(160, 0.8, 1e-5).survivors(
        np.vstack([left, right]), *np.arange(2 * pair_count).reshape(2, -1)
    )

    assert least <= len(candidates) / pair_count <= most
