"""Interleaves sources so that every contiguous range of the output approximates the target weights.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Slot ``i`` of the mixture is
assigned to the source whose cumulative weight interval contains the i-th van der Corput point, and a source's n-th
slot holds its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    rint,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.corpus import deduplicate_by_id, select_texts
from tillhouse.llm.tasks import write_and_reload, make_text_udf, workspace
from tillhouse.llm.words import TokenizedTexts
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sequences import with_window_columns

_POINTS_PER_TASK = 1 << 16


@dataclass(frozen=True)
class Mix:
    """A weighted mixture of sources.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and the source's ``target``. Each row of
    ``spans`` places ``length`` words of ``doc_id``, beginning at word ``start``, at ``offset`` in the block at ``slot``.
    ``epoch`` identifies the pass over the source.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column counting the words sampled from each, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(
            F.sum("length").alias("taken")
        )
        return self.documents.join(sampled_counts, "doc_id", "left").fillna(
            0, ["taken"]
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Column,
    *,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    block_size: int = 1024,
    seed: int = 0,
) -> Mix:
    """Mix documents by ``source`` up to ``budget`` times their word count, with at most ``max_epochs`` passes each.

    ``weights`` is a mapping keyed by source name, or a column expression over ``source``, ``source_size`` and
    ``source_no`` (a zero-based index in code point order). Null is a separate source and sorts last. Sources without a
    weight are not sampled. All others meet their target word count exactly, so only their last block may be partial.
    The result is deterministic for the same rows and seed.

    Rows with a null id are dropped, and the largest row is kept for each duplicate id. Null text counts as zero words.
    Other columns are ignored, and empty input produces an empty mixture.
    """
    word_count_udf = make_text_udf(
        docs.sparkSession, lambda texts: TokenizedTexts(texts).counts, "long"
    )
    texts = select_texts(docs, col("source").cast("string"))
    doc_sizes = deduplicate_by_id(
        write_and_reload(
            texts.select("doc_id", word_count_udf("text").alias("size"), "source")
        )
    )

    with workspace(docs.sparkSession) as scratch:
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), isnull("source").alias("is_last")
        )
        indexed_sources = with_window_columns(
            scratch.stage(source_sizes),
            [],
            ["is_last", "source"],
            totals={"source_no": lit(1)},
        )
        allocation_columns = {
            "weight": _weights_to_column(weights).cast("double"),
            "cap": col("source_size") * float(max_epochs),
        }
        weighted_sources = scratch.stage(
            indexed_sources.withColumn("source_no", col("source_no") - 1).withColumns(
                allocation_columns
            )
        )
        word_budget = budget * (
            weighted_sources.agg(F.sum("source_size")).first()[0] or 0
        )
        quota = least(rint("target"), floor("cap")).cast("long")
        sources = write_and_reload(
            with_targets(
                weighted_sources.fillna(0, ["weight"]), word_budget
            ).withColumn("quota", quota)
        )

    documents = lookup_join(doc_sizes, sources, "source", "inner", nulls_match=True)
    schedule = build_source_schedule(
        sources.select("source_no", ceil(col("quota") / block_size).alias("blocks"))
    )
    spans = _split_into_blocks(documents, block_size, seed).join(
        schedule, ["source_no", "block"]
    )
    return Mix(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        spans.select("slot", "offset", "doc_id", "epoch", "start", "length"),
    )


def with_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add a ``target`` column that allocates ``total`` by ``weight``, redistributing any excess over a row's ``cap``."""
    weight, cap = col("weight"), col("cap")
    if not sources.filter((weight < 0) | (weight >= math.inf)).isEmpty():
        raise ValueError("weights must be finite and not negative")
    scale = 0.0
    while True:
        is_below_cap = weight * scale < cap
        sums = sources.agg(
            F.sum(when(is_below_cap, 0).otherwise(cap)),
            F.sum(when(is_below_cap, weight)),
        )
        capped_total, uncapped_weight = sums.first()
        if not uncapped_weight or (total - capped_total) / uncapped_weight <= scale:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = (total - capped_total) / uncapped_weight


def build_source_schedule(sources: DataFrame) -> DataFrame:
    """Assign a ``source_no`` and ``block`` index to each zero-based ``slot``, given each source's ``blocks`` count.

    The first ``2^k`` van der Corput points are the bit-reversed ``k``-bit integers. Each source is assigned an interval
    with one point per block, and points outside all intervals are skipped. Ranks are computed from a point's bits, so
    no per-source sort is needed, however large a source is.
    """
    num_sources, total_blocks = sources.agg(
        count("*"), coalesce(F.sum("blocks"), lit(0))
    ).first()
    num_bits = max(total_blocks.bit_length(), 1)
    bin_width = 1 + total_blocks // max(num_sources, 1)
    indices = sources.sparkSession.range(
        0, 1 << num_bits, numPartitions=math.ceil((1 << num_bits) / _POINTS_PER_TASK)
    )
    bit_reversal_sql = " + ".join(
        f"(id >> {bit} & 1) * {1 << (num_bits - 1 - bit)}" for bit in range(num_bits)
    )
    points = indices.selectExpr(f"{bit_reversal_sql} AS point").filter(
        col("point") < total_blocks
    )

    # Match points to intervals with a binned range join, using as many bins as there are sources.
    intervals = (
        with_window_columns(
            sources.filter("blocks > 0"),
            [],
            ["source_no"],
            totals={"end": col("blocks")},
        )
        .withColumn("begin", col("end") - col("blocks"))
        .withColumn(
            "cell",
            expr(
                f"explode(sequence(begin div {bin_width}, (end - 1) div {bin_width}))"
            ),
        )
    )
    binned_points = points.selectExpr("*", f"point div {bin_width} AS cell")
    in_interval = (col("begin") <= col("point")) & (col("point") < col("end"))
    return lookup_join(
        binned_points,
        write_and_reload(intervals),
        "cell",
        "inner",
        condition=in_interval,
    ).select(
        _count_earlier_points_below(str(total_blocks), num_bits).alias("slot"),
        "source_no",
        (
            _count_earlier_points_below("end", num_bits)
            - _count_earlier_points_below("begin", num_bits)
        ).alias("block"),
    )


def _count_earlier_points_below(limit: str, num_bits: int) -> Column:
    """Count the van der Corput points that precede a row's ``point`` in the sequence and are less than ``limit``.

    For each set bit of a point, the points with the same lower bits and that bit cleared precede it, evenly spaced.
    """
    count_exprs = (
        f"({limit} - point % {1 << bit} + {(2 << bit) - 1}) div {2 << bit}"
        for bit in range(num_bits)
    )
    return expr(
        " + ".join(
            f"(point >> {bit} & 1) * ({count_expr})"
            for bit, count_expr in enumerate(count_exprs)
        )
    )


def _weights_to_column(weights: Mapping[str | None, float] | Column) -> Column:
    if isinstance(weights, Column):
        return weights
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def _split_into_blocks(documents: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Concatenate each source's documents up to its quota, reshuffling every epoch, and split them into blocks."""
    epochs = sequence(lit(0), expr("(quota - 1) div source_size").cast("int"))
    doc_epochs = (
        documents.filter("size > 0 AND quota > 0")
        .select("source_no", "quota", "doc_id", "size", explode(epochs).alias("epoch"))
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    )
    doc_offsets = with_window_columns(
        doc_epochs,
        ["source_no"],
        ["epoch", "draw", "doc_id"],
        totals={"end": col("size")},
    )
    doc_ranges = doc_offsets.withColumns(
        {"begin": col("end") - col("size"), "end": least("end", "quota")}
    )
    blocks = sequence(
        expr(f"begin div {block_size}"), expr(f"(end - 1) div {block_size}")
    )
    block_begin = col("block") * block_size
    span_begin = greatest("begin", block_begin)
    return (
        doc_ranges.filter("begin < end")
        .withColumn("block", explode(blocks))
        .select(
            "source_no",
            "block",
            "doc_id",
            "epoch",
            (span_begin - block_begin).alias("offset"),
            (span_begin - col("begin")).alias("start"),
            (least("end", block_begin + block_size) - span_begin).alias("length"),
        )
    )
