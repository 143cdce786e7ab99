"""Removes near-duplicate lines with an exact set-similarity join, keeping the first occurrence.

1. Count word frequencies across the corpus and index each line by its rarest words.
2. Drop exact duplicates from each posting list, along with lines that have no candidates after filtering.
3. Verify each line's best candidate first, since one earlier match is enough to remove it. Widen the search only for
   unresolved lines, until it is exhaustive. A cluster of similar lines is never expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm import line_filters
from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    splitmix64,
    ranges,
    starts_run,
)
from tillhouse.llm.corpus import threshold_to_fraction, deduplicate_by_id, select_texts
from tillhouse.llm.key_filter import KeyFilter
from tillhouse.llm.line_filters import POSTING_DTYPE, Candidates, PostingLists
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    aggregate_counters,
    map_batches,
    map_groups,
    estimate_partition_count,
    write_and_reload,
    workspace,
)
from tillhouse.llm.words import TokenizedTexts, text_slices
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import Folder

_LINE_KEYS = ["doc_id", "line"]
_PARTNER_KEYS = ["partner_doc", "partner_line"]
_POSTING_SCHEMA = ", ".join(
    f"{name} {'long' if POSTING_DTYPE[name].itemsize == 8 else 'int'}"
    for name in POSTING_DTYPE.names
)
_CANDIDATE_SCHEMA = "partner_doc long, partner_line int, distance int, has_more boolean"

# Frequency levels per doubling of a word's count.
_LEVELS_PER_OCTAVE = 2
_INPUT_BYTES_PER_BUCKET = 4 << 20
_POSTINGS_PER_SHUFFLE_BATCH = 1 << 18
_CANDIDATE_LIMIT_GROWTH = 32


def deduplicate_lines(docs: DataFrame, threshold: float = 0.8, **options) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` and add ``n_lines`` and ``removed_lines`` columns.

    Documents with no removed lines keep their original text, even if null. Rows with a null id are dropped, and the
    greatest row is kept for each duplicate id. Other columns pass through, except that existing ``n_lines`` and
    ``removed_lines`` columns are overwritten.
    """
    docs = deduplicate_by_id(
        docs.drop("n_lines", "removed_lines").withColumn(
            "text", col("text").cast("string")
        )
    )
    removed_lines_col = sort_array(collect_list("line")).alias("removed_lines")
    removed_by_doc = (
        find_duplicate_lines(docs, threshold, **options)
        .groupBy("doc_id")
        .agg(removed_lines_col)
    )

    def remove_lines(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_slices(batch["text"]):
                lines = pc.split_pattern(texts, "\n")
                removed_lines = batch["removed_lines"][rows].fill_null([])
                offsets = lines.offsets.to_numpy()
                removed_indices = (
                    np.repeat(offsets[:-1], removed_lines.value_lengths())
                    + removed_lines.flatten().to_numpy()
                )
                retained_lines = lines.values.take(
                    np.delete(np.arange(offsets[-1]), removed_indices)
                )
                cleaned_texts = pc.binary_join(
                    pa.ListArray.from_arrays(
                        offsets - np.searchsorted(removed_indices, offsets),
                        retained_lines,
                    ),
                    "\n",
                )
                yield {
                    "others": batch["others"][rows],
                    "text": pc.if_else(
                        batch["text"][rows].is_valid(), cleaned_texts, None
                    ),
                    "n_lines": np.diff(offsets),
                    "removed_lines": removed_lines,
                }

    packed_docs = docs.select(
        "doc_id", "text", expr("struct(* EXCEPT (text))").alias("others")
    )
    schema = f"{packed_docs.select('others').schema.toNullable().toDDL()}, text string, n_lines int, removed_lines array<int>"
    # Use a shuffle hash join to avoid sorting the texts.
    cleaned_docs = map_batches(
        packed_docs.join(removed_by_doc.hint("shuffle_hash"), "doc_id", "left"),
        remove_lines,
        schema,
    )
    original_columns = (
        col(name) if name == "text" else col("others")[name].alias(name)
        for name in docs.columns
    )
    return cleaned_docs.select(*original_columns, "n_lines", "removed_lines")


def find_duplicate_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    *,
    counter_bits: int = 22,
    list_size: int = 1 << 17,
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line`` of each line that matches an earlier line.

    Lines are split on line feeds and ordered by document id, then line number. The earlier line may itself be a
    duplicate. Two lines match if the Jaccard similarity of their word sets is at least ``threshold``. Matching is
    case-sensitive, and lines without words never match. Filtering and exact-duplicate detection use 64-bit word
    hashes; all other matches are verified against the actual words.

    Word frequencies use ``2 ** counter_bits`` shared counters, and posting lists are split into shards of about
    ``list_size``. Both affect only performance: the result is independent of word ordering, and every shard is searched.
    """
    threshold_fraction = threshold_to_fraction(threshold)
    docs = deduplicate_by_id(select_texts(docs))
    with workspace(docs.sparkSession) as scratch:
        frequency_levels = docs.sparkSession.sparkContext.broadcast(
            _compute_frequency_levels(docs, 1 << counter_bits)
        )
        filtered_postings = scratch.stage(
            _build_filtered_postings(
                docs,
                frequency_levels,
                threshold_fraction,
                int(_quantize_counts(np.array(list_size))),
            )
        )
        candidate_postings = filtered_postings.filter("NOT is_copy")
        line_texts = scratch.stage(_fetch_line_texts(docs, candidate_postings))

        duplicate_dfs = [filtered_postings.filter("is_copy").select(*_LINE_KEYS)]
        pairs, candidate_limit = _select_closest_candidates(candidate_postings), 1
        while True:
            match_results = scratch.stage(
                _verify_candidates(scratch.stage(pairs), line_texts, threshold_fraction)
            )
            duplicate_dfs.append(match_results.filter("is_match").select(*_LINE_KEYS))
            unresolved_lines = match_results.filter("has_more AND NOT is_match").select(
                *_LINE_KEYS
            )
            if unresolved_lines.isEmpty():
                return write_and_reload(
                    reduce(DataFrame.union, duplicate_dfs).distinct()
                )
            candidate_limit *= _CANDIDATE_LIMIT_GROWTH
            candidate_postings = scratch.stage(
                _get_unresolved_posting_lists(
                    unresolved_lines, candidate_postings, list_size, scratch
                )
            )
            pairs = (
                _generate_candidates(
                    candidate_postings, threshold_fraction, candidate_limit
                )
                .groupBy(*_LINE_KEYS, *_PARTNER_KEYS)
                .agg(_agg_any("has_more"))
            )


def _compute_frequency_levels(docs: DataFrame, num_counters: int) -> np.ndarray:
    def count_words(texts: pa.Array, counters: np.ndarray) -> None:
        np.add.at(
            counters,
            line_filters.get_counter_index(TokenizedTexts(texts).hashes, num_counters),
            1,
        )

    return aggregate_counters(docs, count_words, num_counters, _quantize_counts)


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    levels = _LEVELS_PER_OCTAVE * np.log2(np.maximum(counts, 1), dtype=np.float32)
    return np.minimum(levels, (1 << line_filters.LEVEL_BITS) - 1).astype(np.uint8)


def _build_filtered_postings(
    docs: DataFrame, frequency_levels: Broadcast, threshold: Fraction, hot_level: int
) -> DataFrame:
    """Return one posting per exact duplicate, plus every posting that may match, with at most one earlier candidate.

    Postings are shuffled as one binary payload per token bucket, which is much cheaper than one row per posting.
    Posting lists for words at or above ``hot_level`` are spread across all buckets, so they cannot be pruned yet.
    """
    num_buckets = estimate_partition_count(docs, _INPUT_BYTES_PER_BUCKET)

    def has_hot_token(postings: np.ndarray) -> np.ndarray:
        return postings["token"] >> line_filters.HASH_BITS >= hot_level

    def pack_by_bucket(postings: np.ndarray) -> Columns:
        bucket_ids = (
            splitmix64(
                np.where(has_hot_token(postings), postings["doc_id"], postings["token"])
            )
            % num_buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bucket_starts = np.flatnonzero(starts_run(bucket_ids[order]))
        payloads = to_binary_array(
            postings.take(order), np.append(bucket_starts, len(order))
        )
        return {"bucket": bucket_ids[order[bucket_starts]], "parcel": payloads}

    def emit_postings(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            for lines, doc_ids, line_numbers in _iter_line_slices(batch):
                buffer.append(
                    line_filters.build_prefix_postings(
                        lines, doc_ids, line_numbers, frequency_levels.value, threshold
                    )
                )
                if sum(map(len, buffer)) >= _POSTINGS_PER_SHUFFLE_BATCH:
                    yield pack_by_bucket(np.concatenate(buffer))
                    buffer = []
        if buffer:
            yield pack_by_bucket(np.concatenate(buffer))

    def filter_postings(batch: pa.RecordBatch) -> Iterator[Columns]:
        postings = flatten_bytes(batch["parcel"])[0].view(POSTING_DTYPE)
        is_duplicate = line_filters.is_duplicate_posting(postings)
        duplicates = postings.compress(is_duplicate & (postings["position"] == 0))
        yield {
            "doc_id": duplicates["doc_id"].copy(),
            "line": duplicates["line"].copy(),
            "is_copy": np.ones(len(duplicates), bool),
        }

        postings = postings.compress(~is_duplicate)
        posting_lists = PostingLists(postings, postings["token"], threshold)
        is_hot = has_hot_token(postings)
        may_match = is_hot.copy()
        may_match[posting_lists.search(~is_hot, 1, earlier_only=False).probe] = True
        candidates = posting_lists.search(may_match, 1, earlier_only=True)
        for rows, candidate_columns in _to_candidate_columns(
            postings, candidates, may_match, is_hot
        ):
            yield {
                name: postings[name][rows] for name in POSTING_DTYPE.names
            } | candidate_columns | {"is_copy": ~may_match[rows]}

    packed_postings = map_batches(docs, emit_postings, "bucket long, parcel binary")
    schema = f"{_POSTING_SCHEMA}, is_copy boolean, {_CANDIDATE_SCHEMA}"
    return map_groups(
        packed_postings, ["bucket"], filter_postings, schema, numbered=num_buckets
    )


def _iter_line_slices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield slices of a batch's lines with their document ids and line numbers."""
    for rows, texts in text_slices(batch["text"]):
        lines = pc.split_pattern(texts, "\n")
        counts = lines.value_lengths().to_numpy()
        doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), counts)
        line_numbers = ranges(0, counts)
        for line_slice, line_texts in text_slices(lines.values):
            yield line_texts, doc_ids[line_slice], line_numbers[line_slice]


def _to_candidate_columns(
    postings: np.ndarray,
    candidates: Candidates,
    is_probe: np.ndarray,
    has_unsearched_shards: np.ndarray,
) -> Iterator[tuple[np.ndarray, Columns]]:
    """Yield probe indices and candidate columns, first for all candidate pairs, then for probes with no candidates."""
    has_more = has_unsearched_shards.copy()
    has_more[candidates.unfinished] = True
    partners = postings.take(candidates.partner)
    partner_columns = {
        "partner_doc": partners["doc_id"].copy(),
        "partner_line": partners["line"].copy(),
    }
    yield candidates.probe, partner_columns | {
        "distance": candidates.distance,
        "has_more": has_more[candidates.probe],
    }
    is_unmatched = is_probe.copy()
    is_unmatched[candidates.probe] = False
    yield np.flatnonzero(is_unmatched), {"has_more": has_more[is_unmatched]}


def _fetch_line_texts(docs: DataFrame, requested_lines: DataFrame) -> DataFrame:
    def extract_lines(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_slices(batch["text"]):
                lines = pc.split_pattern(texts, "\n")
                line_numbers = batch["lines"][rows]
                doc_indices = np.repeat(
                    np.arange(len(texts)), line_numbers.value_lengths()
                )
                line_indices = (
                    lines.offsets.to_numpy()[doc_indices]
                    + line_numbers.flatten().to_numpy()
                )
                doc_ids = batch["doc_id"][rows].take(doc_indices)
                yield {
                    "doc_id": doc_ids,
                    "line": line_numbers.flatten(),
                    "words": lines.values.take(line_indices),
                }

    lines_by_doc = requested_lines.groupBy("doc_id").agg(
        collect_set("line").alias("lines")
    )
    matched_docs = (
        KeyFilter(lines_by_doc.select("doc_id"))
        .thin_out(docs, "doc_id")
        .join(lines_by_doc.hint("shuffle_hash"), "doc_id")
    )
    return map_batches(
        matched_docs, extract_lines, "doc_id long, line int, words binary"
    )


def _select_closest_candidates(candidates: DataFrame) -> DataFrame:
    """Return the candidate with the smallest bitmap distance and a ``has_more`` flag for each potential duplicate."""
    candidate = when(col("partner_doc").isNotNull(), struct("distance", *_PARTNER_KEYS))
    has_more = bool_or("has_more") | ~F.min(candidate).eqNullSafe(F.max(candidate))
    grouped_by_line = candidates.filter("partner_doc IS NOT NULL OR has_more").groupBy(
        *_LINE_KEYS
    )
    return grouped_by_line.agg(
        *(F.min(candidate)[name].alias(name) for name in _PARTNER_KEYS),
        has_more.alias("has_more"),
    )


def _verify_candidates(
    pairs: DataFrame, line_texts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return, for each line, whether any candidate matches (``is_match``) and whether more may exist (``has_more``)."""

    def verify_pairs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows, texts in text_slices(batch["words"]):
                text_pairs = zip(
                    texts.to_pylist(),
                    batch["partner_words"][rows].fill_null(b"").to_pylist(),
                )
                columns = {
                    name: batch[name][rows] for name in (*_LINE_KEYS, "has_more")
                }
                yield columns | {
                    "is_match": [
                        _meets_jaccard_threshold(left, right, threshold)
                        for left, right in text_pairs
                    ]
                }

    pairs_with_texts = lookup_join(
        pairs, line_texts.toDF(*_PARTNER_KEYS, "partner_words"), _PARTNER_KEYS
    ).join(line_texts, _LINE_KEYS)
    verified_pairs = map_batches(
        pairs_with_texts,
        verify_pairs,
        "doc_id long, line int, has_more boolean, is_match boolean",
    )
    return verified_pairs.groupBy(*_LINE_KEYS).agg(
        _agg_any("is_match"), _agg_any("has_more")
    )


def _agg_any(column_name: str) -> Column:
    return bool_or(column_name).alias(column_name)


def _meets_jaccard_threshold(left: bytes, right: bytes, threshold: Fraction) -> bool:
    left_words = set(left.split())
    right_words = set(right.split())
    overlap = len(left_words & right_words)
    return (
        overlap * threshold.denominator
        >= (len(left_words) + len(right_words) - overlap) * threshold.numerator
    )


def _get_unresolved_posting_lists(
    unresolved_lines: DataFrame, postings: DataFrame, list_size: int, scratch: Folder
) -> DataFrame:
    """Return posting lists that contain unresolved lines (flagged ``is_probe``), with shard counts in ``pieces``."""
    flagged_postings = postings.select(*POSTING_DTYPE.names).join(
        unresolved_lines.withColumn("is_probe", lit(True)), _LINE_KEYS, "left"
    )
    token_stats = flagged_postings.groupBy("token").agg(
        _agg_any("is_probe"), ceil(count("*") / list_size).alias("pieces")
    )
    probe_tokens = scratch.stage(token_stats.filter("is_probe").drop("is_probe"))
    return lookup_join(
        flagged_postings.fillna(False, ["is_probe"]),
        probe_tokens,
        "token",
        "inner",
        skewed_like=postings,
    )


def _generate_candidates(
    posting_lists: DataFrame, threshold: Fraction, limit: int
) -> DataFrame:
    """Generate up to ``limit`` earlier candidates per probe from each of up to ``limit`` shards of its posting list."""

    def search_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
        postings = np.empty(len(batch), POSTING_DTYPE)
        for name in POSTING_DTYPE.names:
            postings[name] = batch[name].to_numpy()
        shard_ids = np.cumsum(starts_run(postings["token"], batch["piece"].to_numpy()))
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        candidates = PostingLists(postings, shard_ids, threshold).search(
            is_probe, limit, earlier_only=True
        )
        for probes, candidate_columns in _to_candidate_columns(
            postings, candidates, is_probe, batch["pieces"].to_numpy() > limit
        ):
            yield {
                name: postings[name][probes] for name in _LINE_KEYS
            } | candidate_columns

    num_replicas = when(col("is_probe"), least("pieces", lit(limit))).otherwise(1)
    replicated = posting_lists.withColumn(
        "step", explode(sequence(lit(0), num_replicas - 1))
    )
    sharded = replicated.withColumn(
        "piece", (pmod(xxhash64(*_LINE_KEYS), "pieces") + col("step")) % col("pieces")
    )
    return map_groups(
        sharded,
        ["token", "piece"],
        search_shards,
        f"doc_id long, line int, {_CANDIDATE_SCHEMA}",
        several=True,
    )
