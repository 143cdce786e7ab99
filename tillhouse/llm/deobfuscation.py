"""Noisy channel model for restoring words obfuscated by leetspeak, spacing or repetition.

Each suspicious span is expanded into a lattice that lists, per position, the candidate letters and the probability
of each being obfuscated as observed. Viterbi decoding finds the most likely path under a character trigram language
model combined with the channel model. Text outside these spans is passed through without decoding.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache, cached_property, lru_cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_offsets, ranges, starts_run

# Maps each leetspeak character to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "€": "e",
    "!": "il",
    "|": "il",
    "+": "t",
    "*": "aeiou",
}

# Leetspeak characters that are ordinary punctuation at the end of a word.
_TRAILING_PUNCTUATION = "!|+*"

# Characters inserted between letters to split up a word; the last two are a soft hyphen and a zero-width space.
SEPARATORS = " .-_*\u00ad\u200b"

# Channel model log probabilities: leetspeak substitution, separator insertion, letter repetition, letter doubling,
# and a leetspeak character adjacent to a word being meant literally.
_SUBSTITUTION_LOG_PROB = math.log(0.2)
_INSERTION_LOG_PROB = math.log(0.2)
_REPETITION_LOG_PROB = math.log(0.05)
_DOUBLING_LOG_PROB = math.log(0.002)
_LITERAL_CHAR_LOG_PROB = math.log(0.001)

# Model alphabet: the word boundary, the letters a to z, and buckets shared by all other letters.
ALPHABET_SIZE = 64
_BOUNDARY_SYMBOL = 0
_ASCII_SYMBOLS = 27

# Pseudocount given to the lower-order n-gram distribution when smoothing a higher-order one.
_SMOOTHING = 5.0

_LETTER = 1
_SIGN = 2
_CLOSING_SIGN = 4
_SEPARATOR = 8
_MAX_CACHED_LENGTH = 64


class CodePointBatch:
    """A batch of lowercased, newline-delimited texts, stored as a single string and as an array of code points."""

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts).to_pylist()
        self.string = "\n\n" + "\n".join(lowercased) + "\n\n"
        self.codes = np.frombuffer(self.string.encode("utf-32-le"), np.uint32)
        self.starts = 2 + lengths_to_offsets(
            np.fromiter(map(len, lowercased), np.int64) + 1
        )


def count_trigrams(texts: pa.Array, table: np.ndarray) -> None:
    """Add symbol trigram counts to ``table``, of size ``ALPHABET_SIZE ** 3``. Context resets at word boundaries."""
    symbols = _symbol_table().take(CodePointBatch(texts).codes)
    first = symbols[:-2] * (symbols[1:-1] != _BOUNDARY_SYMBOL)
    second = symbols[1:-1]
    third = symbols[2:]
    table += np.bincount(
        (first.astype(np.int32) * ALPHABET_SIZE + second) * ALPHABET_SIZE + third,
        minlength=len(table),
    )


@dataclass(frozen=True, eq=False)
class Deobfuscator:
    """Trigram decoder. ``log_probabilities[a, b, c]`` is the log probability that symbol ``c`` follows ``a`` and ``b``.

    ``likely_trie`` holds commonly obfuscated words, so that their fragments can be detected among other words.
    """

    log_probabilities: np.ndarray
    likely_trie: np.ndarray = field(default_factory=lambda: _build_trie([]))

    @classmethod
    def from_counts(
        cls, corpus_counts: np.ndarray, likely_words: Iterable[str] = ()
    ) -> Deobfuscator:
        """Build a model from corpus trigram counts, giving half the weight to the commonly obfuscated ``likely_words``."""
        likely_counts = np.zeros_like(corpus_counts)
        likely_words = list(likely_words)
        count_trigrams(pa.array(likely_words, pa.string()), likely_counts)
        likely_counts[0] = 0
        counts = (
            corpus_counts
            + likely_counts
            * max(1.0, corpus_counts.sum() / max(likely_counts.sum(), 1))
        ).reshape((ALPHABET_SIZE,) * 3)
        probabilities = np.full(ALPHABET_SIZE, 1 / ALPHABET_SIZE)
        for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
            smoothed = (ngram_counts + _SMOOTHING * probabilities) / (
                ngram_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
            )
            probabilities = 0.99 * smoothed + 0.01 * probabilities
        # Treat consecutive word boundaries as a single boundary.
        probabilities[:, _BOUNDARY_SYMBOL, _BOUNDARY_SYMBOL] = 1
        return cls(np.log(probabilities), _build_trie(likely_words))

    def restore(self, texts: pa.Array) -> list[str]:
        """Lowercase the texts and replace each suspicious span with its most likely decoding."""
        batch = CodePointBatch(texts)
        joined_text = batch.string
        spans = _find_suspicious_spans(
            batch.codes, self.log_probabilities, self.likely_trie
        )
        span_ranges = pairwise(np.searchsorted(spans[:, 0], batch.starts).tolist())
        restored = []
        for (cursor, next_text_start), (span_lo, span_hi) in zip(
            pairwise(batch.starts.tolist()), span_ranges
        ):
            parts = []
            for start, end in spans[span_lo:span_hi].tolist():
                decode = (
                    self._decode_short
                    if end - start <= _MAX_CACHED_LENGTH
                    else self.decode
                )
                parts += joined_text[cursor:start], decode(joined_text[start:end])
                cursor = end
            restored.append("".join(parts) + joined_text[cursor : next_text_start - 1])
        return restored

    def decode(self, observed: str) -> str:
        """Viterbi-decode one span. Each state encodes the last two symbols and keeps its highest-scoring path."""
        log_probs = self._flat_table
        states = {0: (0.0, None)}
        for candidates in (*build_lattice(observed), [("\n", 0.0)]):
            next_states = {}
            for candidate, channel_log_prob in candidates:
                symbols = _encode_symbols(candidate)
                for state, (score, path) in states.items():
                    score += channel_log_prob
                    for symbol in symbols:
                        score += log_probs[state * ALPHABET_SIZE + symbol]
                        state = (
                            state % ALPHABET_SIZE * ALPHABET_SIZE + symbol
                            if symbol != _BOUNDARY_SYMBOL
                            else 0
                        )
                    if state not in next_states or score > next_states[state][0]:
                        next_states[state] = (score, (path, candidate))
            states = next_states
        (_, (path, _)), parts = states[0], []
        while path:
            path, candidate = path
            parts.append(candidate)
        return "".join(reversed(parts))

    @cached_property
    def _flat_table(self) -> list[float]:
        return self.log_probabilities.ravel().tolist()

    @cached_property
    def _decode_short(self):
        return lru_cache(maxsize=1 << 16)(self.decode)

    def __getstate__(self) -> dict:
        return {
            "log_probabilities": self.log_probabilities,
            "likely_trie": self.likely_trie,
        }


def build_lattice(observed: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the candidate decodings and their channel log probabilities for each run of identical characters.

    Adjacent separators that cannot represent a letter form a single run, even if they differ.
    """
    groups = groupby(
        observed, lambda c: " " if c in SEPARATORS and c not in LEETSPEAK else c
    )
    runs = ["".join(group) for _, group in groups]
    for prev_run, run, next_run in zip([" ", *runs], runs, [*runs[1:], " "]):
        char = run[0]
        if char in LEETSPEAK:
            literal_log_prob = (
                0.0 if prev_run[-1] == next_run[0] == " " else _LITERAL_CHAR_LOG_PROB
            )
            candidates, letters, substitution_log_prob = (
                [(run, literal_log_prob)],
                LEETSPEAK[char],
                _SUBSTITUTION_LOG_PROB,
            )
        else:
            candidates, letters, substitution_log_prob = (
                [(run, 0.0)],
                char * (char.isalpha() and len(run) > 1),
                0.0,
            )
        repeat_log_prob = _DOUBLING_LOG_PROB if len(run) == 2 else _REPETITION_LOG_PROB
        for count in range(1, min(len(run), 2) + 1):
            candidates += [
                (
                    letter * count,
                    substitution_log_prob + repeat_log_prob * (count < len(run)),
                )
                for letter in letters
            ]
        if char in SEPARATORS:
            candidates.append(("", _INSERTION_LOG_PROB))
        yield candidates


def mask_non_letters(texts: list[str]) -> pa.Array:
    """Replace every non-letter character with a space."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    masked = _letter_or_space_table().take(codes).tobytes().decode("utf-32-le")
    offsets = lengths_to_offsets(np.fromiter(map(len, texts), np.int64)).tolist()
    return pa.array(
        [masked[start:end] for start, end in pairwise(offsets)], pa.large_string()
    )


def _find_suspicious_spans(
    codes: np.ndarray, log_probs: np.ndarray, likely_trie: np.ndarray
) -> np.ndarray:
    """Return start and end offsets of words with leetspeak next to a letter, unlikely repetition or inner separators.

    Separator runs can have any length. Runs containing a space also delimit ordinary words, so they count only
    within a sequence of at least three isolated characters, or between fragments of a word in ``likely_trie``.
    """

    def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, offset)

    def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, -offset)

    char_classes = _char_class_table().take(codes)
    is_letter, is_leet, is_punct, is_separator = (
        char_classes & flag != 0 for flag in (_LETTER, _SIGN, _CLOSING_SIGN, _SEPARATOR)
    )
    is_word_char = is_letter | is_leet | is_punct
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    is_inner_separator = (
        is_separator & is_word_char & lag(is_word_char) & lead(is_word_char)
    )

    sep_starts, sep_ends = (
        np.flatnonzero(np.diff(is_separator & ~is_word_char)).reshape(-1, 2).T + 1
    )
    between_isolated = is_isolated[sep_starts - 1] & is_isolated[sep_ends]
    continues_sequence = (
        between_isolated & lead(between_isolated) & (sep_ends + 1 == lead(sep_starts))
    )
    has_space = codes[sep_starts] == ord(" ")
    non_leading_spaces = np.flatnonzero((codes == ord(" ")) & lag(is_separator))
    has_space[np.searchsorted(sep_ends, non_leading_spaces, "right")] = True
    in_word = (
        continues_sequence
        | lag(continues_sequence)
        | (~has_space & is_word_char[sep_starts - 1] & is_word_char[sep_ends])
    )
    is_inner_separator[
        ranges(sep_starts[in_word], sep_ends[in_word] - sep_starts[in_word])
    ] = True

    token_starts, token_ends = (
        np.flatnonzero(is_word_char & ~is_separator & ~shift(is_letter | is_leet))
        for shift in (lag, lead)
    )
    for positions in _find_trie_matches(
        codes, is_separator, token_starts, token_ends, likely_trie
    ):
        is_inner_separator[positions] |= is_separator[positions]

    is_repeat = codes == lag(codes)
    is_suspicious = ((is_leet | is_inner_separator) & lag(is_letter)) | (
        (is_leet | is_punct | is_inner_separator) & lead(is_letter)
    )
    is_suspicious |= is_letter & is_repeat & lag(is_repeat)

    repeat_idx = np.flatnonzero(is_letter & is_repeat)
    prev_symbols, symbols, next_symbols = (
        _symbol_table().take(codes[repeat_idx + offset]) for offset in (-2, 0, 1)
    )
    literal_log_probs = (
        log_probs[prev_symbols, symbols, symbols]
        + log_probs[symbols, symbols, next_symbols]
    )
    is_suspicious[
        repeat_idx[
            log_probs[prev_symbols, symbols, next_symbols] + _DOUBLING_LOG_PROB
            > literal_log_probs
        ]
    ] = True

    spans = (
        np.flatnonzero(np.diff(is_word_char | is_inner_separator)).reshape(-1, 2) + 1
    )
    return spans[
        np.unique(np.searchsorted(spans[:, 1], np.flatnonzero(is_suspicious), "right"))
    ]


def _build_trie(words: Iterable[str]) -> np.ndarray:
    """Build a trie of word shapes as a sorted edge array. Repeats are capped at two, and a boundary ends each word.

    Edges are encoded as ``node * ALPHABET_SIZE + shape``. The root is node 0, and edge ``i`` leads to node ``i + 1``.
    """
    normalized_words = {re.sub(r"(.)\1+", r"\1\1", word) + " " for word in set(words)}
    edges, paths = [], [
        (0, iter(_shape_table().take(list(map(ord, word))).tolist()))
        for word in normalized_words
    ]
    while transitions := [
        (node * ALPHABET_SIZE + shape, suffix)
        for node, suffix in paths
        if (shape := next(suffix, None)) is not None
    ]:
        node_by_edge = {
            edge: node
            for node, edge in enumerate(
                sorted({edge for edge, _ in transitions}), len(edges) + 1
            )
        }
        edges += node_by_edge
        paths = [(node_by_edge[edge], suffix) for edge, suffix in transitions]
    return np.array(edges, np.int64)


def _find_trie_matches(
    codes: np.ndarray,
    is_separator: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    trie: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the positions of trie matches from any of ``starts`` to any of ``ends``, ignoring separators and repeats."""
    if not len(trie):
        return
    shapes = _shape_table().take(codes)
    is_run_start = starts_run(shapes, is_separator) & ~is_separator
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    is_token_end = np.zeros(len(run_starts), bool)
    is_terminal = np.zeros(len(trie) + 1, bool)
    is_token_end[run_ids[ends]] = is_terminal[
        trie[trie % ALPHABET_SIZE == _BOUNDARY_SYMBOL] // ALPHABET_SIZE
    ] = True

    positions = starts
    nodes = np.zeros(len(starts), np.int64)
    while len(positions):
        edges = nodes * ALPHABET_SIZE + shapes[positions]
        edge_idx = np.minimum(np.searchsorted(trie, edges), len(trie) - 1)
        active_idx = np.flatnonzero(
            (trie[edge_idx] == edges) & (shapes[positions] != _BOUNDARY_SYMBOL)
        )
        starts = starts[active_idx]
        positions = positions[active_idx]
        nodes = edge_idx[active_idx] + 1
        is_match = is_terminal[nodes] & is_token_end[run_ids[positions]]
        yield ranges(starts[is_match], positions[is_match] - starts[is_match])
        # Follow both branches: the rest of a run may be repetition, or may start with the word's next letter.
        repeat_idx = np.flatnonzero(shapes[positions + 1] == shapes[positions])
        starts = np.append(starts, starts[repeat_idx])
        nodes = np.append(nodes, nodes[repeat_idx])
        positions = np.append(
            run_starts[run_ids[positions] + 1], positions[repeat_idx] + 1
        )


@cache
def _is_letter_table() -> np.ndarray:
    return np.strings.isalpha(
        np.arange(sys.maxunicode + 1, dtype=np.uint32).view("<U1")
    )


@cache
def _letter_or_space_table() -> np.ndarray:
    return np.where(
        _is_letter_table(), np.arange(sys.maxunicode + 1, dtype=np.uint32), ord(" ")
    )


@cache
def _symbol_table() -> np.ndarray:
    buckets = _ASCII_SYMBOLS + np.arange(sys.maxunicode + 1) % (
        ALPHABET_SIZE - _ASCII_SYMBOLS
    )
    symbols = np.where(_is_letter_table(), buckets, _BOUNDARY_SYMBOL).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, _ASCII_SYMBOLS)
    return symbols


@cache
def _shape_table() -> np.ndarray:
    """Map code points to shapes: symbols shared by a leetspeak character and its letters. Separators are boundaries."""
    shapes = _symbol_table().copy()
    for leet_char, letters in LEETSPEAK.items():
        if leet_char not in SEPARATORS:
            equivalent_shapes = shapes[[ord(letter) for letter in letters]]
            shapes[np.isin(shapes, equivalent_shapes)] = shapes[ord(leet_char)] = (
                equivalent_shapes[0]
            )
    return shapes


@lru_cache(maxsize=4096)
def _encode_symbols(reading: str) -> list[int]:
    return [int(_symbol_table()[ord(char)]) for char in reading]


@cache
def _char_class_table() -> np.ndarray:
    char_classes = _is_letter_table() * np.uint8(_LETTER)
    for leet_char in LEETSPEAK:
        char_classes[ord(leet_char)] = (
            _CLOSING_SIGN if leet_char in _TRAILING_PUNCTUATION else _SIGN
        )
    for separator in SEPARATORS:
        char_classes[ord(separator)] |= _SEPARATOR
    return char_classes
