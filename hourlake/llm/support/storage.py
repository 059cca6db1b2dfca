"""Executor-side file I/O for formats that have no Spark data source.

URIs may point to a shared mount (``file:``) or any filesystem Arrow supports, such as HDFS or S3.
Arrow reads its credentials from the executors' environment.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem, LocalFileSystem

_BUFFER_BYTES = 1024 * 1024


def open_file(address: str) -> io.BufferedReader:
    """Open a file for buffered, seekable reading."""
    fs, path = _resolve_filesystem(address)
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


@contextmanager
def create_file(address: str) -> Iterator[BinaryIO]:
    """Write to a temp file and rename it on success, so a failed task leaves no partial target."""
    fs, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    if address.startswith("file:"):
        return LocalFileSystem(), "/" + address.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(address.replace("s3a://", "s3://", 1))
