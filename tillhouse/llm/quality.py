"""Scores document quality with a small MLP over mean-pooled random-indexing word vectors.

Random indexing (Kanerva et al., 2000) assigns each word a fixed sparse random index vector, and learns its embedding as
the sum of the index vectors of its neighbours in the corpus. It needs a single pass and no vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.llm.arrays import to_binary_array, flatten_bytes, splitmix64, starts_run
from tillhouse.llm.corpus import sample_labelled_docs, select_texts
from tillhouse.llm.network import Network
from tillhouse.llm.tasks import aggregate_counters, make_text_udf
from tillhouse.llm.words import TokenizedTexts

_INDEX_ENTRIES = 2
_FORM_DIMENSIONS = 64
_MAX_FORM_LENGTH = 15
_WORDS_PER_SUM = 4096

# Character classes for a word's first and last byte. Two extra classes cover other ASCII bytes and non-ASCII bytes.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".",
    b",;:",
    b"!?",
)
_BYTE_CLASS_COUNT = len(_BYTE_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        next(
            (idx for idx, members in enumerate(_BYTE_CLASSES) if byte in members),
            len(_BYTE_CLASSES) + byte // 128,
        )
        for byte in range(256)
    ]
)

# Word-form features: first and last byte class, length, and whether the word repeats the previous or any earlier word.
_FORM_FEATURE_COUNT = 2 * _BYTE_CLASS_COUNT + _MAX_FORM_LENGTH + 1 + 2


@dataclass(frozen=True)
class WordVectors:
    """Word embeddings made of a context vector (``contexts``) and a sum of word-form index vectors (``forms``).

    The word-form part also covers words that are rare in the corpus. Words are hashed to rows of ``contexts`` to bound
    the table size; when words collide, the most frequent one dominates the row.
    """

    contexts: np.ndarray
    forms: np.ndarray

    @classmethod
    def learn(
        cls, docs: DataFrame, num_rows: int = 1 << 15, dim: int = 64, seed: int = 0
    ) -> WordVectors:
        """Learn context vectors by summing the index vectors of each word's immediate neighbours across the corpus."""

        def accumulate(texts: pa.Array, counters: np.ndarray) -> None:
            words = TokenizedTexts(texts)
            row_offsets = _hash_to_row_index(words, num_rows) * dim
            is_same_doc = words.owners[:-1] == words.owners[1:]
            hashes = (
                splitmix64(words.hashes + np.uint64(seed))
                .view(np.uint16)
                .reshape(-1, 4)
            )
            for entry in range(_INDEX_ENTRIES):
                entry_hash = hashes[:, entry].astype(np.int64)
                col_idx = (entry_hash >> 1) * dim >> 15
                sign = 2 * (entry_hash & 1) - 1
                np.add.at(
                    counters, row_offsets[:-1] + col_idx[1:], sign[1:] * is_same_doc
                )
                np.add.at(
                    counters, row_offsets[1:] + col_idx[:-1], sign[:-1] * is_same_doc
                )

        sums = aggregate_counters(
            select_texts(docs), accumulate, num_rows * dim, np.float32
        ).reshape(num_rows, dim)
        forms = np.random.default_rng(seed).choice(
            [-1, 0, 0, 0, 0, 0, 0, 1], (_FORM_FEATURE_COUNT, _FORM_DIMENSIONS)
        )
        return cls(
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1),
            forms.astype(np.float32),
        )

    @property
    def width(self) -> int:
        return self.contexts.shape[1] + self.forms.shape[1] + 1

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean-pooled word vector, with its log word count appended."""
        words = TokenizedTexts(texts)
        row_idx = _hash_to_row_index(words, len(self.contexts))
        sums = np.zeros((len(texts), self.contexts.shape[1]))
        for doc_sum, (doc_start, doc_end) in zip(
            sums, pairwise(words.offsets.tolist())
        ):
            for start in range(doc_start, doc_end, _WORDS_PER_SUM):
                vectors = self.contexts.take(
                    row_idx[start : min(start + _WORDS_PER_SUM, doc_end)], axis=0
                )
                doc_sum += np.ones(len(vectors), np.float32) @ vectors
        means = (
            np.hstack([sums, _count_form_features(words) @ self.forms])
            / np.maximum(words.counts, 1)[:, None]
        )
        return np.column_stack([means, np.log1p(words.counts)]).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_samples: int = 40_000,
    ) -> QualityModel:
        """Learn word vectors from all documents and train the classifier on at most ``max_samples`` labelled ones.

        Null labels are ignored and rows are deduplicated by id. If there are no labels, every score is 0.5.
        """
        spark = docs.sparkSession
        vectors = WordVectors.learn(docs)
        vectors_bc = spark.sparkContext.broadcast(vectors)
        pool_udf = make_text_udf(
            spark,
            lambda texts: to_binary_array(vectors_bc.value.pooled(texts)),
            "binary",
        )
        sample = sample_labelled_docs(docs, labels, label_col, max_samples)
        train_table = (
            sample.select("doc_id", "label", pool_udf("text").alias("features"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            flatten_bytes(train_table["features"])[0]
            .view(np.float32)
            .reshape(-1, vectors.width)
        )
        return cls(vectors, Network.fit(features, train_table["label"].to_numpy()))

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pooled(texts))

    def scorer(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a UDF that maps a full text to the probability of label 1, with no shuffle or extra columns.

        Null text is scored as an empty string, and identical texts get the same score.
        """
        model_bc = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: model_bc.value.scores(texts), "double"
        )


def _hash_to_row_index(words: TokenizedTexts, num_rows: int) -> np.ndarray:
    return ((words.hashes >> 32) * num_rows >> 32).view(np.int64)


def _count_form_features(words: TokenizedTexts) -> np.ndarray:
    """Count the occurrences of each word-form feature in each text."""

    def count_per_doc(values: np.ndarray, n_bins: int) -> np.ndarray:
        return np.bincount(
            words.owners * n_bins + values, minlength=len(words.counts) * n_bins
        ).reshape(-1, n_bins)

    doc_word_keys = words.owners.view(np.uint64) << 40 | words.hashes >> 24
    return np.hstack(
        [
            count_per_doc(_BYTE_TO_CLASS[words.data[words.starts]], _BYTE_CLASS_COUNT),
            count_per_doc(
                _BYTE_TO_CLASS[words.data[words.starts + words.lengths - 1]],
                _BYTE_CLASS_COUNT,
            ),
            count_per_doc(
                np.minimum(words.lengths, _MAX_FORM_LENGTH), _MAX_FORM_LENGTH + 1
            ),
            count_per_doc(starts_run(doc_word_keys), 2)[:, :1],
            count_per_doc(starts_run(np.sort(doc_word_keys)), 2)[:, :1],
        ]
    )
