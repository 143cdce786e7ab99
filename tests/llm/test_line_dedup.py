"""Test line deduplication against a brute-force reference."""

from __future__ import annotations

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.conftest import NO_BROADCAST
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
    tokenize_on_whitespace,
)
from tillhouse.llm.line_dedup import deduplicate_lines, find_duplicate_lines
from tillhouse.llm.line_filters import HASH_BITS
from tillhouse.llm.words import TokenizedTexts


def brute_force_duplicate_lines(docs: list[tuple], threshold: float) -> list[tuple]:
    seen, duplicates = [], []
    for doc_id, text in sorted(docs):
        for line_index, line in enumerate((text or "").split("\n")):
            if words := set(tokenize_on_whitespace(line)):
                if any(
                    len(words & other) >= Fraction(str(threshold)) * len(words | other)
                    for other in seen
                ):
                    duplicates.append((doc_id, line_index))
                seen.append(words)
    return duplicates


def make_similar_lines_corpus() -> list[tuple]:
    """Build a corpus of lines near each threshold, many lines from a tiny vocabulary, and lines too long for bitmaps."""
    rng = random.Random(1)
    originals = [
        generate_text(rng, size) for size in (1, 2, 4, 5, 9, 10, 20, 45, 120, 900)
    ]
    lines = [
        apply_random_edits(rng, line, rng.randint(0, 2 + line.count(" ") // 3))
        for line in originals
        for _ in range(25)
    ]
    lines += [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(6, 12))) for _ in range(300)
    ]
    lines += ["all rights reserved"] * 200
    rng.shuffle(lines)
    texts = ["\n".join(lines[start::150]) for start in range(150)] + EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 2**40), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "options"),
    [
        (0.8, {}),
        (0.8, {"list_size": 4}),
        (0.5, {"counter_bits": 3, "list_size": 64}),
        (1, {"counter_bits": 12}),
    ],
)
def test_duplicate_lines_match_brute_force(
    threshold, options, side_by_side, session_with
):
    def check(threshold, options):
        docs = make_similar_lines_corpus()
        spark = session_with(NO_BROADCAST if "list_size" in options else {})
        duplicates_df = find_duplicate_lines(table(spark, docs), threshold, **options)
        assert sorted(duplicates_df.collect()) == brute_force_duplicate_lines(
            docs, threshold
        )

    side_by_side(check)


def test_distinguishes_words_with_colliding_hashes(spark):
    word_a, word_b = "11730407", "15263126"
    assert (
        len(set(TokenizedTexts(pa.array([word_a, word_b])).hashes >> (64 - HASH_BITS)))
        == 1
    )
    # Both words occur equally often, so they also have the same frequency level.
    lines = [
        word_a,
        word_b,
        f"see {word_a}",
        f"see {word_b}",
        f"{word_a} {word_b} {word_a}",
        f"{word_b} {word_a} {word_b}",
        word_a,
        word_b,
    ]
    docs = list(
        enumerate([*lines, f"{word_a} {word_b} a b", f"{word_a} {word_b} a b c"])
    )

    assert sorted(
        find_duplicate_lines(table(spark, docs)).collect()
    ) == brute_force_duplicate_lines(docs, 0.8)


def test_removes_duplicate_lines_and_preserves_other_columns(spark):
    docs = [
        (1, "a b c d e\n\nfirst only\nd c b a e e"),
        (2, "second only\n\na b c d\nA B C D E\n"),
        (3, "first only"),
        (3, "first only"),
        (4, None),
        (5, ""),
        (None, "no id"),
    ]
    deduped_df = deduplicate_lines(
        with_conflicting_columns(table(spark, docs)), counter_bits=12
    )

    assert sorted(
        deduped_df.select(
            "doc_id", "text", "n_lines", "removed_lines", "line"
        ).collect()
    ) == [
        (1, "a b c d e\n\nfirst only", 4, [3], "extra"),
        (2, "second only\n\nA B C D E\n", 5, [2], "extra"),
        (3, "", 1, [0], "extra"),
        (4, None, 1, [], "extra"),
        (5, "", 1, [], "extra"),
    ]
    assert sorted(deduped_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    )
