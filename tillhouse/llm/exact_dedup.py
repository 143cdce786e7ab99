"""Exact deduplication using an extendible hash index in shared storage that persists across batches.

Texts are duplicates if their bytes match after collapsing each run of ASCII whitespace to a single space. Hashes are
only used to find candidates.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tillhouse.llm.arrays import to_binary_array, flatten_bytes
from tillhouse.llm.corpus import deduplicate_by_id, select_texts
from tillhouse.llm.extendible_hash import owned_range
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    estimate_partition_count,
    get_shuffle_partitions,
    workspace,
)
from tillhouse.llm.words import is_space, text_slices
from tillhouse.sources.folders import Folder, work_folder

_BYTES_PER_RANGE = 2 << 20
_MAX_RANGE_BITS = 18
_LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class IndexLayout:
    """Layout of ``key_bits``-bit hash keys: the top ``range_bits`` select the range, the low bits a directory slot."""

    range_bits: int
    key_bits: int = 63
    bucket_keys: int = 64


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``ExactIndex.add`` on ``docs`` using a new, empty index in the shared work folder."""
    return ExactIndex(docs.sparkSession, work_folder(docs.sparkSession).path).add(docs)


class ExactIndex:
    """Persistent index of the distinct texts in all batches added so far. Concurrent writers are not supported.

    The first batch fixes the layout, which defaults to one based on its size. Directories double as the index grows.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: IndexLayout | None = None
    ):
        self.folder = Folder(spark, str(path)).absolute()
        self._layout = layout

    def batch_count(self) -> int:
        return sum(name.startswith("batch-") for name in self.folder.names())

    def add(self, docs: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Index a batch and return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

        Each duplicate group keeps the lowest id from the earliest batch containing its text. ``group_size`` covers this
        and earlier batches. Batches are committed atomically, and an existing ``batch_no`` returns its stored result,
        so an interrupted job can be safely rerun.

        Null texts are treated as empty. Rows with a null id are dropped; rows with the same id are deduplicated to the
        maximum text. Other columns are ignored, and empty input produces an empty result.
        """
        next_batch_no = self.batch_count()
        batch_no = next_batch_no if batch_no is None else batch_no
        if batch_no > next_batch_no:
            raise ValueError(
                f"batch {next_batch_no} must be added before batch {batch_no}"
            )
        if batch_no == next_batch_no:
            self._write_batch(docs, batch_no)
        return self._batch_folder(batch_no).read_rows("documents")

    def _batch_folder(self, batch_no: int) -> Folder:
        return self.folder / f"batch-{batch_no:06d}"

    def _fixed_layout(self, docs: DataFrame) -> IndexLayout:
        if not (self.folder / _LAYOUT_FILE).exists():
            range_bits = min(
                (estimate_partition_count(docs, _BYTES_PER_RANGE) - 1).bit_length(),
                _MAX_RANGE_BITS,
            )
            self.folder.write_text(
                _LAYOUT_FILE,
                json.dumps(asdict(self._layout or IndexLayout(range_bits))),
            )
        return IndexLayout(**json.loads(self.folder.read_text(_LAYOUT_FILE)))

    def _write_batch(self, docs: DataFrame, batch_no: int) -> None:
        layout = self._fixed_layout(docs)
        target = self._batch_folder(batch_no)
        with workspace(docs.sparkSession) as scratch, self.folder.adding(
            target.name
        ) as staging:
            folders = [
                (folder / "ranges").path
                for folder in (*map(self._batch_folder, range(batch_no)), staging)
            ]
            requests = _build_index_requests(
                deduplicate_by_id(select_texts(docs)), layout
            )
            responses = scratch.stage(
                _process_index_requests(requests, layout, folders)
            )
            leaders = responses.filter("leader_id IS NULL").drop("leader_id")
            duplicates = responses.select("doc_id", "leader_id").join(
                leaders.filter("group_size > 1").withColumnRenamed(
                    "doc_id", "leader_id"
                ),
                "leader_id",
            )
            documents = leaders.unionByName(duplicates.drop("leader_id"))
            is_kept = (col("doc_id") == col("keep_id")).alias("kept")
            staging.write_rows(
                "documents",
                documents.select(
                    "doc_id", "keep_id", "group_size", is_kept, "text_sha256"
                ),
            )


def collapse_whitespace(texts: pa.Array) -> pa.Array:
    """Collapse each run of ASCII whitespace to one space and return UTF-8 bytes. ``texts`` must not contain nulls."""
    data, offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    is_repeated = np.zeros(len(data) + 1, bool)
    is_repeated[1:-1] = space_mask[1:] & space_mask[:-1]
    is_repeated[offsets] = False
    drop_indices = np.flatnonzero(is_repeated)
    normalized = np.maximum(data, space_mask.view(np.uint8) * np.uint8(0x20))
    return to_binary_array(
        np.delete(normalized, drop_indices),
        offsets - np.searchsorted(drop_indices, offsets),
    )


def _build_index_requests(docs: DataFrame, layout: IndexLayout) -> DataFrame:
    """Build one index request per document, each assigned to a key range.

    Duplicates are combined map-side: only the leader (the lowest id in an Arrow batch) sends the text to its range.
    The rest reference their leader and are spread across all ranges, so heavily duplicated texts do not cause skew.
    """

    def to_requests(ids_by_text: dict[bytes, list[int]]) -> Iterator[Columns]:
        keys = np.fromiter(
            (
                xxhash.xxh3_64_intdigest(text) >> (64 - layout.key_bits)
                for text in ids_by_text
            ),
            np.int64,
        )
        counts = np.fromiter(map(len, ids_by_text.values()), np.int64)
        leader_ids = np.fromiter(map(min, ids_by_text.values()), np.int64)
        range_ids = keys >> (layout.key_bits - layout.range_bits)
        yield {
            "doc_id": leader_ids,
            "owner": range_ids,
            "key": keys,
            "copies": counts,
            "text": list(ids_by_text),
        }
        doc_ids = np.fromiter(
            (doc_id for ids in ids_by_text.values() for doc_id in ids), np.int64
        )
        doc_leader_ids = np.repeat(leader_ids, counts)
        is_duplicate = doc_ids != doc_leader_ids
        yield {
            "doc_id": doc_ids[is_duplicate],
            "leader_id": doc_leader_ids[is_duplicate],
        }

    def combine_duplicates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids_by_text: dict[bytes, list[int]] = {}
            for row_slice, texts in text_slices(batch["text"]):
                for doc_id, text in zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    collapse_whitespace(texts).to_pylist(),
                ):
                    ids_by_text.setdefault(text, []).append(doc_id)
            yield from to_requests(ids_by_text)

    # Sort so that the Arrow batches, and therefore the leaders, are deterministic across task retries.
    schema = (
        "doc_id long, leader_id long, owner long, key long, copies long, text binary"
    )
    requests = map_batches(
        docs.sortWithinPartitions("doc_id"), combine_duplicates, schema
    )
    fallback_range_id = pmod(xxhash64("doc_id"), lit(1 << layout.range_bits))
    return requests.withColumn("owner", coalesce("owner", fallback_range_id))


def _process_index_requests(
    requests: DataFrame, layout: IndexLayout, folders: Sequence[str]
) -> DataFrame:
    """Upsert each leader's text into its key range and return the resulting entry. Other rows pass through."""

    def iter_requests(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                yield from batch.slice(start, 256).to_pylist()

    def update_ranges(batches: Batches) -> Iterator[Columns]:
        for range_id, rows in groupby(iter_requests(batches), lambda row: row["owner"]):
            leader_by_doc, entries, digests = {}, {}, []
            with owned_range(folders, range_id, layout.bucket_keys) as table:
                for row in rows:
                    if row["text"] is None:
                        leader_by_doc[row["doc_id"]] = row["leader_id"]
                    else:
                        entries[row["doc_id"]] = table.add(
                            row["key"], row["text"], row["doc_id"], row["copies"]
                        )
                        digests.append(hashlib.sha256(row["text"]).hexdigest())
            yield {
                "doc_id": list(leader_by_doc),
                "leader_id": list(leader_by_doc.values()),
            }
            yield {
                "doc_id": list(entries),
                "keep_id": [entry.keep_id for entry in entries.values()],
                "group_size": [entry.group_size for entry in entries.values()],
                "text_sha256": digests,
            }

    # Partition by range id rather than its hash so that ranges are distributed evenly across tasks.
    num_partitions = get_shuffle_partitions(requests.sparkSession)
    partitioned = requests.repartitionById(
        num_partitions, col("owner").cast("int")
    ).sortWithinPartitions("owner", "key", "doc_id")
    return map_batches(
        partitioned,
        update_ranges,
        "doc_id long, leader_id long, keep_id long, group_size long, text_sha256 string",
    )
