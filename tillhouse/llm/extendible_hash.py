"""A single key range of an extendible hash table in shared storage, read and written by the task that owns it.

Based on Fagin et al., "Extendible Hashing: A Fast Access Method for Dynamic Files" (1979). Files are immutable. For
each batch, the task writes three new files: previously unseen texts, the buckets it accessed, and the full directory,
which references bucket files from this and earlier batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from tillhouse.llm.files import file_exists, new_file, open_file

_ENTRY_FIELDS = 6
_SLOT_FIELDS = 4


@dataclass(slots=True)
class Entry:
    """Index entry for a distinct text: the retained id, the document count and the location of its compressed bytes."""

    keep_id: int
    group_size: int
    batch: int
    offset: int
    length: int


@dataclass(eq=False)
class Bucket:
    """Keys sharing their lowest ``depth`` bits, stored as ``count`` entries starting at ``first`` in a batch's file.

    Once the bucket is loaded, ``chains`` maps each key to its entries. Hash collisions are resolved by chaining.
    """

    depth: int
    batch: int = 0
    first: int = 0
    count: int = 0
    chains: dict[int, list[Entry]] | None = None


@contextmanager
def owned_range(
    folders: Sequence[str], number: int, bucket_keys: int
) -> Iterator[ExtendibleHashTable]:
    """Open a key range to add a batch. ``folders`` lists each earlier batch's folder, followed by the new batch's."""
    with ExitStack() as exit_stack:
        table = ExtendibleHashTable(
            [f"{folder}/{number:08d}" for folder in folders], bucket_keys, exit_stack
        )
        yield table
        table.save()


class ExtendibleHashTable:
    """A directory of lazily loaded buckets. A batch reads only the buckets and texts for the keys it looks up."""

    def __init__(self, stems: Sequence[str], bucket_keys: int, exit_stack: ExitStack):
        self._stems = stems
        self._bucket_keys = bucket_keys
        self._files = exit_stack
        self._batch = len(stems) - 1
        self._readers: dict[str, pa.NativeFile] = {}
        self._new_texts = exit_stack.enter_context(new_file(f"{stems[-1]}.texts"))
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._last_key, self._texts_of_last_key = None, {}
        self.directory = self._latest_directory()

    def add(self, key: int, text: bytes, doc_id: int, doc_count: int) -> Entry:
        """Increase a text's count, inserting it under ``doc_id`` if new. Calls for the same key must be consecutive."""
        if key != self._last_key:
            self._last_key, self._texts_of_last_key = key, {}
        chain = self._bucket_of(key).chains.setdefault(key, [])
        entry = next((entry for entry in chain if self._text_of(entry) == text), None)
        if entry is None:
            offset = self._new_texts.tell()
            entry = Entry(
                doc_id,
                0,
                self._batch,
                offset,
                self._new_texts.write(self._compressor.compress(text)),
            )
            self._texts_of_last_key[offset] = text
            chain.append(entry)
            while len(self._bucket_of(key).chains) > self._bucket_keys:
                self._split(key)
        entry.group_size += doc_count
        return entry

    def save(self) -> None:
        entries = []
        for bucket in dict.fromkeys(self.directory):
            if bucket.chains is not None:
                start = len(entries)
                entries += [
                    (
                        key,
                        entry.keep_id,
                        entry.group_size,
                        entry.batch,
                        entry.offset,
                        entry.length,
                    )
                    for key, chain in bucket.chains.items()
                    for entry in chain
                ]
                bucket.batch, bucket.first, bucket.count = (
                    self._batch,
                    start,
                    len(entries) - start,
                )
        slots = [
            (bucket.depth, bucket.batch, bucket.first, bucket.count)
            for bucket in self.directory
        ]
        for suffix, rows in (("buckets", entries), ("directory", slots)):
            with new_file(f"{self._stems[-1]}.{suffix}") as file:
                file.write(np.array(rows, "<i8").tobytes())

    def _split(self, key: int) -> None:
        """Split the key's bucket on the next bit, doubling the directory first if only one slot points to it."""
        full_bucket = self._bucket_of(key)
        split_bit = 1 << full_bucket.depth
        if split_bit == len(self.directory):
            self.directory *= 2
        new_buckets = {
            bit_value: Bucket(full_bucket.depth + 1, chains={})
            for bit_value in (0, split_bit)
        }
        for stored_key, chain in full_bucket.chains.items():
            new_buckets[stored_key & split_bit].chains[stored_key] = chain
        for slot in range(key % split_bit, len(self.directory), split_bit):
            self.directory[slot] = new_buckets[slot & split_bit]

    def _bucket_of(self, key: int) -> Bucket:
        bucket = self.directory[key % len(self.directory)]
        if bucket.chains is None:
            entry_size = 8 * _ENTRY_FIELDS
            page = self._read(
                bucket.batch,
                "buckets",
                bucket.first * entry_size,
                bucket.count * entry_size,
            )
            bucket.chains = {}
            for stored_key, *fields in (
                np.frombuffer(page, "<i8").reshape(-1, _ENTRY_FIELDS).tolist()
            ):
                bucket.chains.setdefault(stored_key, []).append(Entry(*fields))
        return bucket

    def _text_of(self, entry: Entry) -> bytes:
        if entry.batch == self._batch:
            return self._texts_of_last_key[entry.offset]
        return zstandard.decompress(
            self._read(entry.batch, "texts", entry.offset, entry.length)
        )

    def _read(self, batch_no: int, suffix: str, offset: int, length: int) -> bytes:
        path = f"{self._stems[batch_no]}.{suffix}"
        if path not in self._readers:
            self._readers[path] = self._files.enter_context(open_file(path))
        return self._readers[path].read_at(length, offset)

    def _latest_directory(self) -> list[Bucket]:
        path = next(
            filter(
                file_exists,
                (f"{stem}.directory" for stem in reversed(self._stems[:-1])),
            ),
            None,
        )
        if path is None:
            return [Bucket(0, chains={})]
        with open_file(path) as file:
            slots = np.frombuffer(file.read(), "<i8").reshape(-1, _SLOT_FIELDS).tolist()
        directory = []
        for slot, (depth, *location) in enumerate(slots):
            directory.append(
                Bucket(depth, *location)
                if slot < 1 << depth
                else directory[slot % (1 << depth)]
            )
        return directory
