"""Stores token ids in raw binary shards, with a minimal perfect hash index for lookup by document id.

Directory layout:

- ``shards/<n>.bin``: raw little-endian token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Documents are
  sorted by ascending id across the shards, which a trainer can memory-map directly.
- ``index/<n>.mph``: the index partition for documents where ``fingerprint % part_count == n``. Contains an 8-byte
  length prefix, the serialized perfect hash function, and one ``SLOT_DTYPE`` record per document.
- ``keys``: a Parquet table of document ids, since a perfect hash function cannot enumerate its keys.
- ``store.json``: the token id dtype, the number of index partitions and the token count of each shard.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from tillhouse.llm.arrays import to_binary_array, lengths_to_offsets
from tillhouse.llm.corpus import deduplicate_by_id, select_texts
from tillhouse.llm.files import new_file, open_file, read_ranges
from tillhouse.llm.perfect_hash import PerfectHash
from tillhouse.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_groups,
    estimate_partition_count,
    workspace,
)
from tillhouse.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, DocumentEncoder
from tillhouse.llm.words import text_slices
from tillhouse.sources.folders import Folder

# Offsets and lengths are in tokens. The fingerprint is the document id's XXH64, which is collision-free for 64-bit ids.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("shard", "<i4"), ("offset", "<i8"), ("n_tokens", "<u4")]
)

# Must match the seed of Spark's xxhash64.
_FINGERPRINT_SEED = 42

# Read block size in tokens. Documents that start in the same block of a shard are read together.
_IDS_PER_STRETCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    encoder: DocumentEncoder,
    path: str,
    keys_per_part: int = 1 << 16,
    bytes_per_shard: int = 64 << 20,
) -> TokenStore:
    """Tokenize documents and atomically write them to a new store at ``path``.

    Texts are shuffled once, range-partitioned by id into about ``bytes_per_shard`` of input per partition. Each task
    tokenizes its partition and streams it to a shard. Building the index shuffles only document locations, into index
    partitions of about ``keys_per_part`` keys.

    Null or empty text is stored as a single EOS token. Rows with a null id are dropped, and duplicate ids keep the
    lexicographically greatest text. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    id_type = "<u2" if encoder.largest_id() < 1 << 16 else "<u4"
    target = Folder(spark, str(path)).absolute()
    with workspace(spark) as scratch, target.parent.adding(target.name) as staging:
        sharded = deduplicate_by_id(select_texts(docs)).repartitionByRange(
            estimate_partition_count(docs, bytes_per_shard), "doc_id"
        )
        locations = scratch.stage(
            _write_shards(
                sharded.sortWithinPartitions("doc_id"), encoder, id_type, staging.path
            )
        )
        shard_sizes = dict(locations.groupBy("shard").sum("n_tokens").collect())
        part_count = max(1, math.ceil(locations.count() / keys_per_part))
        written_parts = _write_index(
            _with_index_partition(locations, part_count), staging.path
        ).collect()
        staging.write_rows("keys", locations.select("doc_id"))
        metadata = {
            "id_type": id_type,
            "part_count": part_count,
            "empty_parts": sorted(
                set(range(part_count)) - {row.part for row in written_parts}
            ),
            "shard_sizes": [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=-1) + 1)
            ],
        }
        staging.write_text("store.json", json.dumps(metadata))
    return TokenStore(target.path)


class TokenStore:
    """Token store reader that supports bulk lookups through Spark and point lookups from any Python process."""

    def __init__(self, path: str):
        self.path = str(path)
        with open_file(f"{self.path}/store.json") as file:
            metadata = json.loads(file.read())
        self.id_type = np.dtype(metadata["id_type"])
        self._part_count = metadata["part_count"]
        self._empty_parts = set(metadata["empty_parts"])
        self._shard_starts = lengths_to_offsets(
            np.array(metadata["shard_sizes"], np.int64)
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Takes four small reads regardless of store size."""
        digest = xxhash.xxh64_digest(
            doc_id.to_bytes(8, "little", signed=True), _FINGERPRINT_SEED
        )
        fingerprint = int.from_bytes(digest, "big", signed=True)
        _, slots = self._find(fingerprint % self._part_count, np.array([fingerprint]))
        return (
            self._read_ids(slots["shard"][0], slots["offset"], slots["n_tokens"])
            if len(slots)
            else None
        )

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return Folder(spark, self.path).read_rows("keys")

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` and return its ``start``, ``n_tokens`` and binary 32-bit ``ids``.

        ``start`` is the document's global token offset in the store. Null and unknown ids are dropped. Shards are read
        in bounded blocks distributed across tasks, so no task has to read or buffer an entire shard.
        """

        def probe_index(rows: pa.RecordBatch) -> Iterator[Columns]:
            match_idx, slots = self._find(
                rows["part"][0].as_py(), rows["fingerprint"].to_numpy()
            )
            yield {"doc_id": rows["doc_id"].take(match_idx)} | {
                name: slots[name].copy() for name in SLOT_DTYPE.names
            }

        def read_tokens(rows: pa.RecordBatch) -> Iterator[Columns]:
            shard = rows["shard"][0].as_py()
            offsets = rows["offset"].to_numpy()
            lengths = rows["n_tokens"].to_numpy()
            yield {
                "doc_id": rows["doc_id"],
                "start": self._shard_starts[shard] + offsets,
                "n_tokens": lengths,
                "ids": to_binary_array(
                    self._read_ids(shard, offsets, lengths).astype(ID_TYPE),
                    lengths_to_offsets(lengths),
                ),
            }

        doc_ids = _with_index_partition(
            keys.select(col("doc_id").cast("long")).dropna().distinct(),
            self._part_count,
        )
        locations = map_groups(
            doc_ids,
            ["part"],
            probe_index,
            "doc_id long, shard int, offset long, n_tokens long",
        )
        blocks = locations.withColumn("stretch", expr(f"offset div {_IDS_PER_STRETCH}"))
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_groups(
            blocks, ["shard", "stretch"], read_tokens, schema, order=["offset"]
        )

    def _find(
        self, part: int, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe an index partition and return the indices of the matching fingerprints and their slot records."""
        if part in self._empty_parts:
            return np.empty(0, np.int64), np.empty(0, SLOT_DTYPE)
        with open_file(_index_path(self.path, part)) as file:
            mph_size = int.from_bytes(file.read(8), "little")
            slot_idx = PerfectHash.from_bytes(file.read(mph_size)).slots(fingerprints)
            candidates = np.argsort(slot_idx)[np.count_nonzero(slot_idx < 0) :]
            offsets = 8 + mph_size + slot_idx[candidates] * SLOT_DTYPE.itemsize
            slots = np.frombuffer(
                b"".join(
                    read_ranges(
                        file, offsets, np.full(len(candidates), SLOT_DTYPE.itemsize)
                    )
                ),
                SLOT_DTYPE,
            )
        is_match = slots["fingerprint"] == fingerprints[candidates]
        return candidates[is_match], slots[is_match]

    def _read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        itemsize = np.int64(self.id_type.itemsize)
        with open_file(_shard_path(self.path, shard)) as file:
            return np.frombuffer(
                b"".join(read_ranges(file, offsets * itemsize, lengths * itemsize)),
                self.id_type,
            )


def _shard_path(store_dir: str, shard: int) -> str:
    return f"{store_dir}/shards/{shard:07d}.bin"


def _index_path(store_dir: str, part: int) -> str:
    return f"{store_dir}/index/{part:07d}.mph"


def _with_index_partition(rows: DataFrame, part_count: int) -> DataFrame:
    fingerprint = xxhash64("doc_id")
    return rows.withColumns(
        {"fingerprint": fingerprint, "part": pmod(fingerprint, lit(part_count))}
    )


def _write_shards(
    sorted_docs: DataFrame, encoder: DocumentEncoder, id_type: str, store_dir: str
) -> DataFrame:
    def write_shard(batches: Batches) -> Iterator[Columns]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with new_file(_shard_path(store_dir, shard)) as file:
            for batch in chain([first_batch], batches):
                for row_slice, texts in text_slices(
                    batch["text"], ENCODING_SLICE_BYTES
                ):
                    ids, offsets = encoder.encode(texts)
                    file.write(ids.astype(id_type).tobytes())
                    yield {
                        "doc_id": batch["doc_id"][row_slice],
                        "shard": np.full(len(texts), shard),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    tokens_written += len(ids)

    return map_batches(
        sorted_docs, write_shard, "doc_id long, shard int, offset long, n_tokens long"
    )


def _write_index(locations: DataFrame, store_dir: str) -> DataFrame:
    def write_index_partition(rows: pa.RecordBatch) -> Iterator[Columns]:
        part = rows["part"][0].as_py()
        fingerprints = rows["fingerprint"].to_numpy()
        mph = PerfectHash.build(fingerprints)
        slot_idx = mph.slots(fingerprints)
        slots = np.empty(len(rows), SLOT_DTYPE)
        for name in SLOT_DTYPE.names:
            slots[name][slot_idx] = rows[name].to_numpy()
        mph_bytes = mph.to_bytes()
        with new_file(_index_path(store_dir, part)) as file:
            file.write(
                len(mph_bytes).to_bytes(8, "little") + mph_bytes + slots.tobytes()
            )
        yield {"part": [part]}

    return map_groups(locations, ["part"], write_index_partition, "part long")
