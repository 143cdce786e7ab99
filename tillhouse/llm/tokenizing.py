"""Encodes texts to token ids with the ``tokenizers`` library, caching the result for each distinct word."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from tillhouse.llm.tasks import make_text_udf
from tillhouse.llm.words import text_slices

# The dtype of token ids serialized in binary columns.
ID_TYPE = np.dtype("<u4")

# Each slice requires a scan of the entire word cache, so slices are larger here than elsewhere.
ENCODING_SLICE_BYTES = 8 << 20

_MAX_REMEMBERED_BYTES = 48 << 20
_REQUEST_BYTES = 1 << 13

# Normalizer and pre-tokenizer steps known never to operate across the boundaries from ``_find_word_boundaries``.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


class DocumentEncoder:
    """Encodes full texts on the executors without special tokens, then appends the EOS token ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. A Python worker retains
    the broadcast, including its word cache, only as long as its tasks use it.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        self.end_id = end_id
        self._tokenizer_file = str(tokenizer_file)
        self._words = spark.sparkContext.broadcast(
            CachingWordEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
        )

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_file(self._tokenizer_file).get_vocab().values()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text offsets."""
        ids, offsets = self._words.value.encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def as_function(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a UDF that encodes text as little-endian 32-bit token ids, treating nulls as empty strings."""
        return make_text_udf(
            spark,
            lambda texts: to_binary_array(*self.encode(texts)),
            "binary",
            ENCODING_SLICE_BYTES,
        )


class CachingWordEncoder:
    """Wraps a tokenizer with a bounded per-word cache, producing the same token ids several times faster.

    Texts are split only where the tokenizer itself would split them. If that cannot be guaranteed, they are encoded
    without splitting.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    @cached_property
    def cuts_words(self) -> bool:
        return _splits_at_words(json.loads(self._definition))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = (
            to_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        new_ids = [
            self._ask_tokenizer(chunk)
            for _, chunk in text_slices(new_words, _REQUEST_BYTES)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_idx)
        while self._words.nbytes + self._ids.nbytes > _MAX_REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        return ids

    def _ask_tokenizer(self, words: pa.Array) -> pa.Array:
        ids = [
            enc.ids
            for enc in self._tokenizer.encode_batch_fast(
                words.to_pylist(), add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
        return pa.LargeListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), ID_TYPE)
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets at which UTF-8 text can safely be split.

    A boundary precedes a space or newline that follows a visible character, and a period or comma that follows an
    ASCII letter. U+00C0 to U+07FF contains no whitespace and counts as visible; longer UTF-8 sequences are not checked.
    """
    ends_visible_char = (data > 0x20) & (data < 0x7F)
    ends_visible_char[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == ord(" ")) | (data == ord("\n"))
    is_punct = (data == ord(".")) | (data == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_visible_char[:-1] & is_space[1:]) | (
        is_letter[:-1] & is_punct[1:]
    )
    return is_boundary


def _splits_at_words(config: dict) -> bool:
    def matches_any(step: dict, known_steps: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in settings.items())
            for settings in known_steps
        )

    stages = [
        config[name] for name in ("normalizer", "pre_tokenizer") if config.get(name)
    ]
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers", stage.get("pretokenizers", [stage]))
    ]
    may_span_boundary = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" \n.,")
        for token in config.get("added_tokens", ())
    )
    return (
        any(matches_any(step, _SPLITTING_STEPS) for step in steps)
        and all(matches_any(step, _SPLITTING_STEPS + _LOCAL_STEPS) for step in steps)
        and not (may_span_boundary or config["model"].get("dropout"))
    )
