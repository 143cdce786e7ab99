"""Test the tokenization, array, file and Spark task helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import table, tokenize_on_whitespace
from tillhouse.llm.arrays import label_connected_components
from tillhouse.llm.corpus import (
    threshold_to_fraction,
    sample_labelled_docs,
    deduplicate_by_id,
)
from tillhouse.llm.files import new_file, open_file, read_ranges
from tillhouse.llm.key_filter import KeyFilter
from tillhouse.llm.tasks import aggregate_counters, map_groups
from tillhouse.llm.words import TokenizedTexts, text_slices


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\x00é  \n\t", max_size=90) | st.text("ab", min_size=30, max_size=35),
        max_size=8,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in tokenize_on_whitespace(text)]

    assert tokenized.counts.tolist() == [
        len(tokenize_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, tokenized.hashes.tolist())))
        == len(set(expected))
        == len(set(tokenized.hashes.tolist()))
    )


def test_slices_cover_input_without_splitting_texts():
    slices = [
        part.to_pylist()
        for _, part in text_slices(pa.array(["ab", None, "long text", "c", "d"]), 5)
    ]
    assert slices == [["ab", ""], ["long text"], ["c", "d"]]


def test_shuffled_chain_is_one_connected_component():
    chain = np.random.default_rng(0).permutation(np.arange(2, 500))
    assert label_connected_components(501, chain[:-1], chain[1:]).tolist() == [
        0,
        1,
        *[2] * 498,
        500,
    ]


def test_failed_write_leaves_no_file(tmp_path):
    with pytest.raises(KeyError), new_file(f"file:{tmp_path}/a b") as file:
        file.write(b"half")
        raise KeyError
    assert not list(tmp_path.iterdir())


def test_reads_byte_ranges(tmp_path):
    (tmp_path / "data").write_bytes(b"0123456789")
    with open_file(f"file://{tmp_path}/data") as file:
        assert list(read_ranges(file, np.array([0, 0, 7]), np.array([9, 1, 0]))) == [
            b"012345678",
            b"0",
            b"",
        ]
        with pytest.raises(EOFError):
            list(read_ranges(file, np.array([8]), np.array([3])))


@pytest.mark.parametrize("several", [False, True])
def test_groups_are_not_split_across_arrow_batches(session_with, several):
    spark = session_with(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
            "spark.sql.shuffle.partitions": "1",
        }
    )
    sizes = dict(enumerate([4, 4, 1, 11, 1, 1, 2, 8, 3]))
    df = table(
        spark, [(key,) for key, size in sizes.items() for _ in range(size)], "key long"
    )

    def count_by_key(batch):
        yield dict(zip(("key", "size"), np.unique(batch["key"], return_counts=True)))

    assert map_groups(
        df, ["key"], count_by_key, "key long, size long", several=several
    ).collect() == list(sizes.items())


def test_sums_counters_across_partitions(spark):
    def count_text_lengths(texts, counters):
        np.add.at(counters, TokenizedTexts(texts).counts * 1000, 1)

    counters = aggregate_counters(
        table(spark, [(n, "w " * (n % 10)) for n in range(100)]),
        count_text_lengths,
        9001,
    )
    assert counters[::1000].tolist() == [10] * 10 and counters.sum() == 100


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = KeyFilter(spark.range(-51200, 51200, 1024)).thin_out(
        spark.range(-51200, 51200, 8), "id"
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(range(-51200, 51200, 1024)) and len(matched_ids) < 400


def test_deduplicate_by_id_keeps_max_row(spark):
    df = table(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, "c"), (2, "c"), (3, None), (None, "d")],
    )
    assert sorted(deduplicate_by_id(df).collect()) == [(1, "b"), (2, "c"), (3, None)]


def test_labelled_sample_respects_limit_and_excludes_invalid_labels(spark):
    docs_df = table(spark, [(n, "text") for n in range(20)] * 2)
    labels = [(0, None), (1, 0), (1, 1), (None, 1), *((n, 0) for n in range(10, 100))]
    labels_df = table(spark, labels, "doc_id long, toxic int")

    assert dict(
        sample_labelled_docs(docs_df, labels_df, "toxic", 50).drop("text").collect()
    ) == {1: 1} | dict(labels[4:14])
    assert sample_labelled_docs(docs_df, labels_df, "toxic", 5).count() == 5


@pytest.mark.parametrize("threshold", [0, -0.5, 1.01])
def test_rejects_invalid_thresholds(threshold):
    with pytest.raises(ValueError, match="threshold"):
        threshold_to_fraction(threshold)
