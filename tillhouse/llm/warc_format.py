"""Record-level parsing and serialization for the WARC 1.1 format (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa

from tillhouse.llm.files import new_file, open_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UPPER_CASE_WORDS = {"warc", "id", "uri", "ip"}


@dataclass(frozen=True)
class Record:
    """A WARC record: ordered header fields with lowercase names, and a content block."""

    fields: tuple[tuple[str, str], ...]
    block: bytes

    def get(self, name: str) -> str | None:
        return next((value for field, value in self.fields if field == name), None)

    def with_fields(self, updates: dict[str, str | None]) -> Record:
        """Return a copy with the given fields set. A value of None removes the field."""
        retained = [(name, value) for name, value in self.fields if name not in updates]
        return Record(
            (
                *(
                    (name, value)
                    for name, value in updates.items()
                    if value is not None
                ),
                *retained,
            ),
            self.block,
        )

    def with_block(self, block: bytes) -> Record:
        return Record(self.fields, block).with_fields(
            {"warc-block-digest": f"sha1:{sha1_base32(block)}"}
        )

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into HTTP headers and payload. A non-HTTP block is treated entirely as payload."""
        if not (self.get("content-type") or "").startswith("application/http"):
            return b"", self.block
        blank_line = _BLANK_LINE.search(self.block)
        end = blank_line.end() if blank_line else len(self.block)
        return self.block[:end], self.block[end:]

    def to_bytes(self) -> bytes:
        fields = [
            (name, value) for name, value in self.fields if name != "content-length"
        ]
        header = "".join(
            f"{_format_header_name(name)}: {value}\r\n" for name, value in fields
        )
        return (
            f"WARC/1.1\r\n{header}Content-Length: {len(self.block)}\r\n\r\n".encode()
            + self.block
            + b"\r\n\r\n"
        )


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(*name: object) -> str:
    """Derive a deterministic record id from ``name``, so that task retries produce the same id."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(name)).urn}>"


def read_archive(path: str) -> Iterator[Record]:
    """Stream the records of a plain or gzipped archive. Raise ``ValueError`` with the path if it is corrupt."""
    with open_file(path) as file:
        is_gzipped = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if is_gzipped else file, 1 << 20
        )
        try:
            while line := stream.readline():
                if line.startswith(b"WARC/"):
                    yield _read_record(stream)
                elif line.strip():
                    raise ValueError(f"a record starts with {line[:20]!r}")
        except (OSError, ValueError) as error:
            raise ValueError(f"cannot read the archive {path}: {error}") from error


def write_archive(
    path: str, records: Iterable[Record], date: str, compression_level: int
) -> int:
    """Write a warcinfo record followed by ``records``, one gzip member each. Return the count, excluding warcinfo."""
    warcinfo_fields = {
        "warc-type": "warcinfo",
        "warc-record-id": record_id(path),
        "warc-date": date,
        "warc-filename": path.rpartition("/")[2],
        "content-type": "application/warc-fields",
    }
    warcinfo = Record(
        tuple(warcinfo_fields.items()),
        b"software: tillhouse\r\nformat: WARC File Format 1.1\r\n",
    )
    count = 0
    with new_file(path) as file:
        file.write(zlib.compress(warcinfo.to_bytes(), compression_level, _GZIP_WINDOW))
        for record in records:
            file.write(
                zlib.compress(record.to_bytes(), compression_level, _GZIP_WINDOW)
            )
            count += 1
    return count


def _read_record(stream: io.BufferedReader) -> Record:
    fields = []
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}".strip())
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.strip()))
    length = dict(fields).get("content-length", "")
    if not length.isdigit():
        raise ValueError("a record has no Content-Length")
    block = stream.read(int(length))
    if len(block) < int(length):
        raise ValueError("the last record is cut off")
    return Record(tuple(fields), block)


@lru_cache(maxsize=1024)
def _format_header_name(name: str) -> str:
    return "-".join(
        word.upper() if word in _UPPER_CASE_WORDS else word.capitalize()
        for word in name.split("-")
    )
