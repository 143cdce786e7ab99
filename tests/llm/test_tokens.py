"""Tests for encoding, packing and the token store, using the tokenizers library and naive best-fit as references."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import token_store, tokenizing
from tillhouse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_chunk,
    pack_sequences,
)
from tillhouse.llm.perfect_hash import PerfectHash
from tillhouse.llm.queries import packed_pieces, stored_token_ids, get_tokenizer_path
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.tokenizing import DocumentEncoder, CachingWordEncoder
from tillhouse.operators.joins import input_bytes

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZé1'.,!Σİ中😀 \n\t\r\x1c\x85\xa0́ 　",
    "'s",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@cache
def definition(name: str) -> str:
    return Path(get_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def encoders(name: str) -> tuple[Tokenizer, CachingWordEncoder]:
    return Tokenizer.from_str(definition(name)), CachingWordEncoder(definition(name))


def get_reference_token_ids(name: str, text: str | None) -> list[int]:
    return encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: CachingWordEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets)[1:-1]]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def sample(data_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pylist()
    }


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        max_size=6,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encoders(name)[1].cuts_words
    assert encode_texts(encoders(name)[1], texts) == [
        get_reference_token_ids(name, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_REMEMBERED_BYTES", 2000)
    rng = random.Random(8)
    encoder = CachingWordEncoder(definition(BYTE_BPE))
    for text in (generate_text(rng, 100) for _ in range(10)):
        assert encode_texts(encoder, [text]) == [
            get_reference_token_ids(BYTE_BPE, text)
        ]


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(definition(BYTE_BPE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("one, two.\nthree").ids
    assert encode_texts(
        CachingWordEncoder(json.dumps(config)), ["one, two.\nthree"]
    ) == [expected]


@given(
    st.integers(1, 33).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(0, size), max_size=60)
        )
    )
)
def test_best_fit_assigns_each_item_to_tightest_bin(case):
    capacity, lengths = case
    remaining_by_bin = []
    for length, bin_index, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        if not any(remaining >= length for remaining in remaining_by_bin):
            remaining_by_bin.append(capacity)
        assert (
            remaining_by_bin[bin_index]
            == capacity - offset
            == min(remaining for remaining in remaining_by_bin if remaining >= length)
        )
        remaining_by_bin[bin_index] -= length


def test_sample_packs_contiguously_with_near_optimal_sequence_count(
    spark, data_dir, sample
):
    rows = packed_pieces(spark, str(data_dir / "sf0.001")).collect()

    expected = []
    for doc_id, text in sample.items():
        ids = [*get_reference_token_ids(BYTE_BPE, text), 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_index, start, end - start, crc32(ids[start:end]))
            )
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 2048
        and len(sequence_lengths) <= 1.03 * sum(sequence_lengths.values()) / 2048
    )


def test_sequences_include_rows_with_edge_case_ids_and_texts(spark):
    rng = random.Random(9)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, n) for n in range(40))]),
        (None, "no id"),
        (1, ""),
        (1, "again"),
    ]
    encoder = DocumentEncoder(spark, get_tokenizer_path(BYTE_BPE), end_id=0)
    packed_df = pack_sequences(
        tokenize_and_chunk(with_conflicting_columns(table(spark, docs)), encoder, 64),
        64,
        pieces_per_group=40,
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert (
            sequence.ids[4 * chunk.offset :].startswith(chunk.ids)
            and len(sequence.ids) <= 4 * 64
        )
        assert (chunk.doc_id, chunk.offset) in zip(sequence.doc_ids, sequence.offsets)
    packed_tokens = np.frombuffer(
        b"".join(row.ids for row in sequences.values()), "<u4"
    ).tolist()
    assert Counter(packed_tokens) == Counter(
        token
        for _, text in docs
        for token in (*get_reference_token_ids(BYTE_BPE, text), 0)
    )


def test_packing_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    df = table(
        spark,
        [(3, "a", "old"), (5, "b", "old"), (None, "c", "old")],
        "length int, row string, offset string",
    )
    assert sorted(pack_sequences(df.dropna(), 8).collect()) == [
        (3, "a", 0, 5),
        (5, "b", 0, 0),
    ]
    with pytest.raises(ValueError, match="2 rows have no length from 0 to 4"):
        pack_sequences(df, 4)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(count):
    keys = np.arange(count) * 7 - 9
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 3.5 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.array([1, 2, 1]))


def test_token_store_round_trips_sample(spark, data_dir, sample):
    tokens_by_doc = {
        doc_id: [*get_reference_token_ids(WORD_BPE, sample[doc_id]), 2]
        for doc_id in sorted(sample)
    }
    lengths = list(map(len, tokens_by_doc.values()))
    expected = list(
        zip(
            tokens_by_doc,
            accumulate(lengths, initial=0),
            lengths,
            map(crc32, tokens_by_doc.values()),
        )
    )
    assert (
        sorted(stored_token_ids(spark, str(data_dir / "sf0.001")).collect()) == expected
    )


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_shards_store_raw_ids_in_order_and_lookup_returns_only_stored_keys(
    session_with, tmp_path, end_id, id_type
):
    spark = session_with({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(10)
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 20) for _ in range(40))]
    docs = sorted(zip([-(2**63), 2**63 - 1, *rng.sample(range(0, 200, 2), 100)], texts))
    docs_df = with_conflicting_columns(
        table(spark, [*docs, *docs[:3], (None, "no id")])
    )
    encoder = DocumentEncoder(spark, get_tokenizer_path(WORD_BPE), end_id)
    write_token_store(docs_df, encoder, tmp_path / "store", keys_per_part=2)

    store = TokenStore(tmp_path / "store")
    tokens_by_doc = {
        n: [*get_reference_token_ids(WORD_BPE, text), end_id] for n, text in docs
    }
    shards = [
        np.fromfile(path, id_type)
        for path in sorted(tmp_path.glob("store/shards/*.bin"))
    ]
    all_tokens = np.concatenate(shards).tolist()
    assert len(shards) > 1 and all_tokens == [
        token for doc_tokens in tokens_by_doc.values() for token in doc_tokens
    ]
    assert {
        doc_id: store.get(doc_id).tolist() for doc_id in tokens_by_doc
    } == tokens_by_doc
    assert all(store.get(missing_id) is None for missing_id in range(1, 400, 2))
    actual = store.lookup(
        table(spark, [(n,) for n in (None, *range(100), *range(100))], "doc_id int")
    ).collect()
    assert sorted(row.doc_id for row in actual) == [
        doc_id for doc_id in tokens_by_doc if 0 <= doc_id < 100
    ]
    for row in actual:
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == all_tokens[row.start :][: row.n_tokens]
            == tokens_by_doc[row.doc_id]
        )


def test_shard_count_scales_with_input_and_chunked_reads_return_all_tokens(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "_IDS_PER_STRETCH", 64)
    rng = random.Random(11)
    texts = [generate_text(rng, rng.randrange(1, 100)) for _ in range(200)]
    docs_df = table(spark, list(enumerate(texts)))
    encoder = DocumentEncoder(spark, get_tokenizer_path(WORD_BPE), 2)
    min_shards = spark.sparkContext.defaultParallelism + 12

    store = write_token_store(
        docs_df,
        encoder,
        tmp_path / "store",
        bytes_per_shard=input_bytes(docs_df) // min_shards,
    )

    assert len(list(tmp_path.glob("store/shards/*.bin"))) >= min_shards
    actual = sorted(store.lookup(store.keys(spark)).collect())
    expected_tokens = [[*get_reference_token_ids(WORD_BPE, text), 2] for text in texts]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected_tokens
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected_tokens[:-1]), initial=0)
    )
