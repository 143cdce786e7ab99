"""Packs documents into fixed-length training sequences, splitting only documents that exceed the sequence length.

Uses best-fit decreasing with a segment tree; see Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from tillhouse.llm.corpus import select_texts
from tillhouse.llm.tasks import Columns, map_groups, write_and_reload
from tillhouse.llm.tokenizing import ID_TYPE, DocumentEncoder


def tokenize_and_chunk(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize and chunk documents, returning ``doc_id``, ``piece``, ``start``, ``length`` and binary ``ids``.

    Every chunk of a document except the first has exactly ``capacity`` tokens. Null or empty text yields one chunk
    containing only the EOS token. Each row is treated as a separate document, even if its id is null or duplicated
    (as in an upsampled mixture).
    """
    encoded = select_texts(docs).select(
        "doc_id", encoder.as_function(docs.sparkSession)("text").alias("ids")
    )
    num_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long")
    chunk_ends = sequence(
        (num_tokens - 1) % capacity + 1, num_tokens, lit(capacity).cast("long")
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    ids = substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    chunks = encoded.select(
        "doc_id", "ids", posexplode(chunk_ends).alias("piece", "end")
    )
    return chunks.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_sequences(
    chunks: DataFrame, capacity: int, pieces_per_group: int = 100_000
) -> DataFrame:
    """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` within that sequence.

    Rows are hashed into groups of about ``pieces_per_group`` so that all groups have a similar length distribution.
    Each group is packed in a single task, which receives only the lengths. Compared with packing globally, each group
    adds about one partially filled sequence.

    Existing ``sequence_id`` and ``offset`` columns are overwritten; all other columns pass through. Raises
    ``ValueError`` if any length is null or outside ``[0, capacity]``.
    """
    payload = chunks.drop("sequence_id", "offset")
    indexed = write_and_reload(
        payload.select(
            monotonically_increasing_id().alias("row_no"), struct("*").alias("row")
        )
    )
    lengths = indexed.select("row_no", col("row.length").cast("long").alias("length"))
    row_count, valid_count = lengths.agg(
        count("*"), count_if(col("length").between(0, capacity))
    ).first()
    if valid_count < row_count:
        raise ValueError(
            f"{row_count - valid_count} rows have no length from 0 to {capacity}"
        )
    num_groups = max(1, math.ceil(row_count / pieces_per_group))

    def pack_group(batch: pa.RecordBatch) -> Iterator[Columns]:
        bin_ids, offsets = pack_best_fit(batch["length"].to_pylist(), capacity)
        sequence_ids = np.array(bin_ids) * num_groups + batch["group"][0].as_py()
        yield {
            "row_no": batch["row_no"],
            "sequence_id": sequence_ids,
            "offset": offsets,
        }

    bucketed = lengths.withColumn("group", pmod(xxhash64("row_no"), lit(num_groups)))
    schema = "row_no long, sequence_id long, offset long"
    assignments = map_groups(
        bucketed, ["group"], pack_group, schema, order=[desc("length"), "row_no"]
    )
    return indexed.join(assignments, "row_no").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into binary ``ids`` per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Run best-fit bin packing over the items in input order, and return their bin ids and offsets."""
    open_bins = OpenBins(capacity)
    bin_count = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        bin_id, free_space = open_bins.take_tightest(length) or (bin_count, capacity)
        bin_count = max(bin_count, bin_id + 1)
        open_bins.put(bin_id, free_space - length)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


class OpenBins:
    """Indexes bins by free space, using a segment tree whose nodes record whether their range contains any bin.

    Insertion and removal both take O(log capacity) time, regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._is_filled = [False] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        node = self._leaves + free_space
        while node and not self._is_filled[node]:
            self._is_filled[node] = True
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        is_filled = self._is_filled
        node = self._leaves + length
        while not is_filled[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if is_filled[2 * node] else 2 * node + 1
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            is_filled[node] = False
            while node > 1 and not is_filled[node ^ 1]:
                node //= 2
                is_filled[node] = False
        return bin_id, free_space
