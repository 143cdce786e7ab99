"""Test source mixing against its specification."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.conftest import NO_BROADCAST
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_on_whitespace,
)
from tillhouse.llm.mixing import mix_sources, build_source_schedule, with_targets
from tillhouse.llm.queries import build_production_mix

SCHEMA = "doc_id long, text string, source string"

# Sorted by code point, which differs from UTF-16 order for the last two strings.
SOURCES = ["", "B", "a", "～", "\U0001f600", None]


def allocate_capped_shares(weights: dict, caps: dict, total: float) -> dict:
    shares = {
        name: total * weight / sum(weights.values()) for name, weight in weights.items()
    }
    capped = {name: caps[name] for name in weights if shares[name] > caps[name]}
    uncapped_weights = {
        name: weight for name, weight in weights.items() if name not in capped
    }
    return (
        capped
        | allocate_capped_shares(uncapped_weights, caps, total - sum(capped.values()))
        if capped
        else shares
    )


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(11)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
        *(generate_text(rng, rng.randint(1, 60)) for _ in range(300)),
    ]
    return [
        (doc_id, text, rng.choices(SOURCES, [1, 9, 2, 4, 3, 2])[0])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("total", "expected"),
    [(6, [3, 1, 2, 0]), (13, [4, 3, 6, 0]), (31, [4, 20, 7, 0]), (500, [4, 100, 7, 0])],
)
def test_redistributes_excess_above_cap(spark, total, expected):
    sources_df = table(
        spark,
        [(0, 3, 4), (1, 1, 100), (2, 2, 7), (3, 0, 9)],
        "number int, weight double, cap double",
    )
    assert [
        row.target for row in sorted(with_targets(sources_df, total).collect())
    ] == expected


@pytest.mark.parametrize("weight", [-1, np.inf, np.nan])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        with_targets(table(spark, [(weight, 1)], "weight double, cap double"), 1)


def test_schedule_follows_van_der_corput_sequence_and_prefixes_approximate_weights(
    spark,
):
    counts = np.array([700, 0, 1, 45, 254])
    points = (int(f"{i:010b}"[::-1], 2) for i in range(1024))
    sources = [
        int(np.searchsorted(counts.cumsum(), point, "right"))
        for point in points
        if point < 1000
    ]

    rows = sorted(
        build_source_schedule(
            table(spark, list(enumerate(counts)), "source_no long, blocks long")
        ).collect()
    )

    assert rows == [
        (slot, source, sources[:slot].count(source))
        for slot, source in enumerate(sources)
    ]
    assert (
        np.abs(
            np.eye(5)[sources].cumsum(axis=0)
            - np.outer(np.arange(1, 1001), counts / 1000)
        ).max()
        < 4
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST], ids=["broadcast", "salted"])
def test_each_source_meets_its_target_word_count(session_with, settings, docs):
    spark = session_with(settings)
    mix_df = build_production_mix(
        with_conflicting_columns(
            table(spark, [*docs, *docs[:9], (None, "x", "a")], SCHEMA)
        )
    ).taken()

    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(tokenize_on_whitespace(text))
    caps = {source: 2 * size for source, size in sizes.items()}
    targets = allocate_capped_shares(
        dict(zip(SOURCES, [3, 1, 2] * 2)), caps, 1.5 * sizes.total()
    )
    for row, (doc_id, text, source) in zip(sorted(mix_df.collect()), docs, strict=True):
        assert row[:5] == (
            doc_id,
            source,
            len(tokenize_on_whitespace(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        epochs = targets[source] / sizes[source]
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
        sampled_counts[source] += row.taken
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_are_full_and_depend_on_seed_not_partitioning(spark, session_with, docs):
    def collect_spans(session, rows: list[tuple], seed: int) -> list:
        mix = mix_sources(
            table(session, rows, SCHEMA),
            {"B": 2, None: 1},
            budget=0.3,
            block_size=50,
            seed=seed,
        )
        return sorted(mix.spans.collect())

    rows = collect_spans(spark, docs, 0)
    block_sizes = Counter()
    sources_by_slot = defaultdict(set)
    for row in rows:
        assert row.offset == block_sizes[row.slot] and row.start + row.length <= len(
            tokenize_on_whitespace(docs[row.doc_id][1])
        )
        block_sizes[row.slot] += row.length
        sources_by_slot[row.slot].add(docs[row.doc_id][2])

    assert (
        list(block_sizes) == list(range(len(block_sizes)))
        and sum(size != 50 for size in block_sizes.values()) <= 2
    )
    assert all(sources in ({"B"}, {None}) for sources in sources_by_slot.values())
    assert (
        collect_spans(
            session_with({"spark.sql.shuffle.partitions": "3"}), docs[::-1], 0
        )
        == rows
        != collect_spans(spark, docs, 1)
    )
