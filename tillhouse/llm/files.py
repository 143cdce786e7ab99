"""Lets tasks read and write files of their own formats in shared storage."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tillhouse.llm.arrays import starts_run

_BUFFER_BYTES = 1 << 20

# Ranges that start in the same stretch of this many bytes are fetched with one request.
_REQUEST_BYTES = 1 << 20

# Hadoop's names for file systems that Arrow knows by another.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file under a hidden name and rename it once it is whole.

    A task that dies leaves nothing that a reader would open, and its next attempt writes the same name again.
    """
    system, target = _locate(path)
    folder, _, name = target.rpartition("/")
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    system.create_dir(folder)
    file = system.open_output_stream(draft, compression=None, buffer_size=_BUFFER_BYTES)
    try:
        with file:
            yield file
    except BaseException:
        system.delete_file(draft)
        raise
    system.move(draft, target)


def open_file(path: str) -> pa.NativeFile:
    system, name = _locate(path)
    return system.open_input_file(name)


def file_exists(path: str) -> bool:
    system, name = _locate(path)
    return system.get_file_info(name).is_file


def read_ranges(
    file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """The bytes of ranges given in ascending order of their offsets."""
    ends = offsets + lengths
    for first, end in pairwise(
        [*np.flatnonzero(starts_run(offsets // _REQUEST_BYTES)), len(offsets)]
    ):
        base = int(offsets[first])
        data = file.read_at(int(ends[first:end].max()) - base, base)
        if base + len(data) < ends[first:end].max():
            raise EOFError("the file ends before a range that its index names")
        for start, stop in zip(offsets[first:end].tolist(), ends[first:end].tolist()):
            yield data[start - base : stop - base]


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    remote = re.fullmatch(r"(?!file:)(\w+)://([^/]*)(.*)", path)
    if not remote:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    scheme, authority, name = remote.groups()
    system, root = _file_system(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
    return system, root.rstrip("/") + name


@cache
def _file_system(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)
