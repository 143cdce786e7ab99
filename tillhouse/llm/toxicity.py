"""Toxicity scoring for documents, with deobfuscation to counter filter evasion.

The deobfuscated text is scored by logistic regression over learned terms: whole words and their prefix stems.
Weights are non-negative, so padding an insult with benign text does not lower its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log, size

from tillhouse.llm.arrays import splitmix64, starts_run
from tillhouse.llm.corpus import sample_labelled_docs, select_texts
from tillhouse.llm.deobfuscation import (
    ALPHABET_SIZE,
    Deobfuscator,
    count_trigrams,
    mask_non_letters,
)
from tillhouse.llm.network import minimize_with_adam, sigmoid
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    aggregate_counters,
    map_batches,
    make_text_udf,
    workspace,
)
from tillhouse.llm.words import TokenizedTexts, text_slices

# Stem lengths in bytes. A word's terms are the word itself plus each of these prefixes that is shorter than it.
_STEM_BYTES = (4, 5, 6, 7)

# A term is a truncated hash. The remaining bits of a 64-bit sort key hold the text's index within its slice.
_TERM_BITS = 44
_FILTER_BITS = 20

# A term's evidence is the log-likelihood ratio of the toxic rate among its documents against the overall base rate.
# Candidate terms must meet both the evidence and the odds ratio threshold.
_MIN_EVIDENCE = 5
_MIN_ODDS_RATIO = 4

# A weight's prior standard deviation is its term's evidence times this factor. Among co-occurring terms, such as the
# words of a heavily duplicated toxic document, this favours those that also appear in other toxic documents.
_DEVIATION_PER_EVIDENCE = 0.22

# Words matching a term with at least this weight are passed to the character model as likely words.
_SIGNIFICANT_WEIGHT = 0.5

# Maximum number of (text, term) pairs collected to the driver for training. Above this, the gradient is aggregated on
# the executors at every step, which is slower but gives the same weights.
_HITS_IN_MEMORY = 1 << 22

# Maps (weights, bias) to the gradient of the loss: one entry per weight, followed by one for the bias.
_GradientFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model over sorted ``terms`` and their ``weights``. ``bias`` is the log odds when no term matches."""

    deobfuscator: Deobfuscator
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_labelled: int = 40_000,
    ) -> ToxicityModel:
        """Fit the character model on all documents, and the term weights on at most ``max_labelled`` labelled ones.

        Null labels are ignored. Rows are deduplicated by id, and labelled texts again after deobfuscation. Every term
        with enough evidence is fitted. Without toxic examples, all scores are below 0.5.
        """
        spark = docs.sparkSession
        with workspace(spark) as scratch:
            trigrams = aggregate_counters(
                select_texts(docs), count_trigrams, ALPHABET_SIZE**3
            )
            deobfuscator_bc = spark.sparkContext.broadcast(
                Deobfuscator.from_counts(trigrams)
            )
            restore = make_text_udf(
                spark,
                lambda texts: mask_non_letters(deobfuscator_bc.value.restore(texts)),
                "string",
            )
            sample = sample_labelled_docs(docs, labels, label, max_labelled)
            sample = scratch.stage(
                _deduplicate_texts(sample.withColumn("text", restore("text")))
            )
            num_docs, num_toxic = sample.agg(
                count("*"), count_if(col("label") == 1)
            ).first()
            candidates = (
                _candidate_terms(sample, (num_toxic + 1) / (num_docs + 2))
                .toArrow()
                .sort_by("term")
            )
            terms = candidates["term"].to_numpy().view(np.uint64)
            prior_stds = _DEVIATION_PER_EVIDENCE * candidates["evidence"].to_numpy()
            weights, bias = _fit_weights(
                _distributed_gradient_fn(scratch.stage(_term_matches(sample, terms))),
                prior_stds,
            )
            likely_words = (
                _matching_words(sample, terms[weights >= _SIGNIFICANT_WEIGHT])
                .toArrow()["word"]
                .to_pylist()
            )
        return cls(
            Deobfuscator.from_counts(trigrams, likely_words),
            terms[weights > 0],
            weights[weights > 0],
            bias,
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = TokenizedTexts(mask_non_letters(self.deobfuscator.restore(texts)))
        word_idx, term_idx, presence = _find_terms(words, self.terms)
        return sigmoid(
            self.bias
            + np.bincount(
                words.owners[word_idx], self.weights[term_idx] * presence, len(texts)
            )
        )

    def scorer(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a UDF that computes the probability that a whole text is toxic. It requires no shuffle.

        Null is scored as an empty string, and identical texts get the same score.
        """
        model_bc = spark.sparkContext.broadcast(self)
        return make_text_udf(
            spark, lambda texts: model_bc.value.scores(texts), "double"
        )

    def restorer(self, spark: SparkSession) -> Callable[[Column | str], Column]:
        """Return a UDF that produces the deobfuscated, lowercase text used for scoring."""
        deobfuscator_bc = spark.sparkContext.broadcast(self.deobfuscator)
        return make_text_udf(
            spark, lambda texts: deobfuscator_bc.value.restore(texts), "string"
        )


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the lowest id and the majority label. Ties count as toxic."""
    label = (avg("label") >= 0.5).cast("int")
    return sample.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), label.alias("label")
    )


def _extract_terms(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield per-word term hashes and a validity mask, first for whole words and then for each stem length."""
    yield words.hashes >> (64 - _TERM_BITS), words.lengths > 0
    prefixes = words.heads(max(_STEM_BYTES))
    for length in _STEM_BYTES:
        yield splitmix64(prefixes << (64 - 8 * length) | length) >> (
            64 - _TERM_BITS
        ), words.lengths > length


def _find_terms(
    words: TokenizedTexts, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one word index, the term index and the presence for each (text, term) match in the sorted ``vocab``.

    Presence is a saturating term frequency: 1 for a single occurrence, approaching 2 with more.
    """
    # Few words match the vocabulary, and a bitmap prefilter rejects the rest faster than a binary search would.
    shift = _TERM_BITS - _FILTER_BITS
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocab >> shift] = True
    matches = []
    for terms, has_term in _extract_terms(words):
        word_idx = np.flatnonzero(prefilter[(terms >> shift).view(np.int64)] & has_term)
        term_idx = np.minimum(np.searchsorted(vocab, terms[word_idx]), len(vocab) - 1)
        matches.append(
            np.stack([word_idx, term_idx])[:, vocab[term_idx] == terms[word_idx]]
        )
    word_idx, term_idx = np.hstack(matches)
    _, first_idx, counts = np.unique(
        words.owners[word_idx] * len(vocab) + term_idx,
        return_index=True,
        return_counts=True,
    )
    return word_idx[first_idx], term_idx[first_idx], 2 - 1 / counts


def _candidate_terms(sample: DataFrame, base_rate: float) -> DataFrame:
    """Return ``term`` and ``evidence`` for terms that are significantly overrepresented in toxic documents."""

    def count_terms(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            term_label_keys = []
            for rows, texts in text_slices(batch["text"]):
                words = TokenizedTexts(texts)
                text_bits = words.owners.view(np.uint64) << _TERM_BITS
                keys = np.sort(
                    np.concatenate(
                        [
                            (text_bits | terms)[has_term]
                            for terms, has_term in _extract_terms(words)
                        ]
                    )
                )
                text_idx, terms = np.divmod(
                    keys[starts_run(keys)].view(np.int64), 1 << _TERM_BITS
                )
                term_label_keys.append(
                    2 * terms + batch["label"][rows].to_numpy()[text_idx]
                )
            keys, counts = np.unique(
                np.concatenate(term_label_keys), return_counts=True
            )
            yield {
                "term": keys // 2,
                "toxic": counts * (keys % 2),
                "clean": counts * (1 - keys % 2),
            }

    counts = map_batches(sample, count_terms, "term long, toxic long, clean long")
    terms = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_rate = (col("toxic") + 0.5) / (col("toxic") + col("clean") + 1)
    toxic_lift = toxic_rate / float(base_rate)
    clean_lift = (1 - toxic_rate) / float(1 - base_rate)
    evidence = col("toxic") * log(toxic_lift) + col("clean") * log(clean_lift)
    candidates = terms.filter(
        (toxic_lift > _MIN_ODDS_RATIO * clean_lift) & (evidence >= _MIN_EVIDENCE)
    )
    return candidates.select("term", evidence.alias("evidence"))


def _term_matches(sample: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return each document's ``doc_id`` and ``label`` with the indices of its ``terms`` and their ``presence``."""

    def match_terms(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_slices(batch["text"]):
                words = TokenizedTexts(texts)
                word_idx, term_idx, presence = _find_terms(words, terms)
                offsets = np.searchsorted(
                    words.owners[word_idx], np.arange(len(texts) + 1)
                )
                yield {
                    "doc_id": batch["doc_id"][rows],
                    "label": batch["label"][rows],
                    "terms": pa.ListArray.from_arrays(offsets, term_idx),
                    "presence": pa.ListArray.from_arrays(offsets, presence),
                }

    return map_batches(
        sample,
        match_terms,
        "doc_id long, label int, terms array<int>, presence array<double>",
    )


def _matching_words(sample: DataFrame, terms: np.ndarray) -> DataFrame:
    """Return one matching ``word`` for each (document, term) match."""

    def extract_words(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for _, texts in text_slices(batch["text"]):
                words = TokenizedTexts(texts)
                word_idx = _find_terms(words, terms)[0]
                spans = zip(words.starts[word_idx], words.lengths[word_idx])
                yield {
                    "word": [
                        words.data[start : start + length].tobytes()
                        for start, length in spans
                    ]
                }

    return map_batches(sample, extract_words, "word string")


def _distributed_gradient_fn(matches: DataFrame) -> _GradientFn:
    """Build the logistic loss gradient function. Small inputs run on the driver, larger ones on the executors."""
    if (matches.agg(F.sum(size("terms"))).first()[0] or 0) <= _HITS_IN_MEMORY:
        return _in_memory_gradient_fn(matches.toArrow().sort_by("doc_id"))

    def compute_gradient(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        params_bc = matches.sparkSession.sparkContext.broadcast((weights, bias))

        def sum_gradients(batches: Batches) -> Iterator[Columns]:
            batch_gradients = (
                _in_memory_gradient_fn(batch)(*params_bc.value) for batch in batches
            )
            yield {
                "slopes": [
                    sum(
                        batch_gradients, np.zeros(len(params_bc.value[0]) + 1)
                    ).tobytes()
                ]
            }

        partial_sums = map_batches(matches, sum_gradients, "slopes binary").collect()
        params_bc.destroy()
        return sum(np.frombuffer(row.slopes) for row in partial_sums)

    return compute_gradient


def _in_memory_gradient_fn(matches: pa.Table | pa.RecordBatch) -> _GradientFn:
    labels = matches["label"].to_numpy()
    doc_idx = np.repeat(
        np.arange(len(labels)), pc.list_value_length(matches["terms"]).to_numpy()
    )
    term_idx, presence = (
        pc.list_flatten(matches[name]).to_numpy() for name in ("terms", "presence")
    )

    def compute_gradient(weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                bias + np.bincount(doc_idx, weights[term_idx] * presence, len(labels))
            )
            - labels
        )
        return np.append(
            np.bincount(term_idx, errors[doc_idx] * presence, len(weights)),
            errors.sum(),
        )

    return compute_gradient


def _fit_weights(
    gradient_fn: _GradientFn, prior_stds: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias by MAP estimation. One clean pseudo-observation keeps the bias negative."""
    weights = np.zeros(len(prior_stds))
    bias = np.zeros(1)

    def compute_regularized_gradients() -> tuple[np.ndarray, np.ndarray]:
        np.maximum(weights, 0, out=weights)
        loss_gradient = gradient_fn(weights, bias)
        return loss_gradient[:-1] + weights / prior_stds**2, loss_gradient[
            -1
        ] + sigmoid(bias)

    minimize_with_adam(
        (weights, bias),
        compute_regularized_gradients,
        steps=400,
        learning_rate=0.3,
        memory=0.95,
    )
    return np.maximum(weights, 0), float(bias[0])
