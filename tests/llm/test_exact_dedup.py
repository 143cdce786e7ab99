"""Test the extendible hash index against a dictionary-based reference implementation."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.exact_dedup import ExactIndex, IndexLayout, find_exact_duplicates
from tillhouse.llm.extendible_hash import owned_range


def add_to_reference_index(groups: dict[str, list], docs: list[tuple]) -> list[tuple]:
    normalized = {
        doc_id: re.sub("[\x20\x09-\x0d]+", " ", text or "")
        for doc_id, text in sorted(docs)
    }
    for doc_id, text in normalized.items():
        groups.setdefault(text, []).append(doc_id)
    digests = {
        text: hashlib.sha256(text.encode()).hexdigest() for text in normalized.values()
    }
    return [
        (
            doc_id,
            groups[text][0],
            len(groups[text]),
            doc_id == groups[text][0],
            digests[text],
        )
        for doc_id, text in normalized.items()
    ]


@pytest.mark.parametrize(
    "layout", [None, IndexLayout(range_bits=1, key_bits=6, bucket_keys=2)]
)
def test_detects_duplicates_across_batches(spark, tmp_path, layout):
    rng, groups = random.Random(5), {}
    texts = (
        [generate_text(rng, 3) for _ in range(300)]
        + ["a  b", "a\nb", " a b", "A b"]
        + ["a hot text"] * 150
        + EDGE_CASE_TEXTS
    )
    ids = iter(rng.sample(range(10_000), 2000))
    for batch_size in (400, 1, 0, 900):
        docs = [(next(ids), text) for text in rng.choices(texts, k=batch_size)]
        result_df = ExactIndex(spark, str(tmp_path), layout).add(table(spark, docs))
        assert sorted(result_df.collect()) == add_to_reference_index(groups, docs)


def test_adding_a_batch_is_idempotent(spark, tmp_path):
    index = ExactIndex(spark, str(tmp_path))
    docs_df = table(spark, [(1, "a"), (2, "a")])
    assert [index.add(docs_df, batch_no=0).first().group_size for _ in range(2)] == [
        2,
        2,
    ]
    with pytest.raises(ValueError, match="batch 1 must be added"):
        index.add(docs_df, batch_no=2)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        table(spark, [(3, None), (2, ""), (2, ""), (None, ""), (1, "a"), (1, "b")])
    )
    assert sorted(find_exact_duplicates(docs_df).collect()) == add_to_reference_index(
        {}, [(1, "b"), (2, ""), (3, "")]
    )


def test_directory_doubles_without_rewriting_unchanged_buckets(tmp_path):
    batch_dirs = [str(tmp_path / name) for name in ("first", "second")]
    with owned_range(batch_dirs[:1], 0, bucket_keys=4) as index:
        for key in range(64):
            index.add(key, b"text %d" % key, key, 1)
        assert len(index.directory) == 16

    with owned_range(batch_dirs, 0, bucket_keys=4) as index:
        assert index.add(5, b"text 5", 100, 2).keep_id == 5
        assert index.add(5, b"another text", 101, 1).keep_id == 101
        index.add(64 + 5, b"one key too many", 102, 1)
        assert (len(index.directory), len(set(index.directory))) == (32, 17)
    assert sum(bucket.batch for bucket in set(index.directory)) == 2
