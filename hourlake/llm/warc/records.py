"""Encode and decode individual WARC records."""

import base64
import hashlib
import io
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple

# Magic bytes at the start of an uncompressed record and a gzip member.
PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_MAX_HEADER_LINES = 1000
_MAX_LINE_BYTES = 16 * 1024 * 1024
_CHUNK_BYTES = 8192


class Record(NamedTuple):
    """A WARC record's header fields (keyed by lowercase name), content block and end offset."""

    fields: dict[str, str]
    block: bytes
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block, with the HTTP headers stripped if it is an HTTP message."""
        if self.fields.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record, omitting header ``fields`` whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    record = b"".join((header.encode(), _BLANK_LINE, block, _BLANK_LINE))
    return zlib.compress(record, wbits=_GZIP_FORMAT) if compress else record


def decode_record(
    archive: BinaryIO,
    offset: int,
    length: int,
    compressed: bool,
    skip_block: bool = False,
) -> Record | None:
    """Parse the record at ``offset`` in an archive of ``length`` bytes; return None if invalid."""
    archive.seek(offset)
    stream = io.BufferedReader(_GzipMember(archive)) if compressed else archive
    try:
        fields = _read_header(stream)
        size = int(fields["content-length"])
        if size < 0 or (not compressed and archive.tell() + size > length):
            return None
        block = _skip(stream, size) if skip_block else stream.read(size)
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or (
            compressed and stream.read(1)
        ):
            return None
    except (ValueError, KeyError, EOFError, zlib.error):
        return None
    return Record(fields, block, archive.tell())


def _read_header(stream: BinaryIO) -> dict[str, str]:
    if stream.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        raise ValueError("no version line")
    fields, name = {}, None
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline(_MAX_LINE_BYTES).decode(errors="replace")
        if line == "\r\n":
            return fields
        if line.startswith((" ", "\t")):
            fields[name] += " " + line.strip(" \t\r\n")
        else:
            name, value = line.split(":", 1)
            fields[name := name.lower()] = value.strip(" \t\r\n")
    raise ValueError("the header does not end")


def _skip(stream: BinaryIO, size: int) -> bytes:
    if stream.seekable():
        stream.seek(size, io.SEEK_CUR)
    else:
        while size and (chunk := stream.read(min(size, _CHUNK_BYTES))):
            size -= len(chunk)
    return b""


class _GzipMember(io.RawIOBase):
    """Stream that decompresses one gzip member, leaving the archive just past the member at EOF."""

    def __init__(self, archive: BinaryIO):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP_FORMAT)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content and not self._inflater.eof:
            chunk = self._inflater.unconsumed_tail or self._archive.read(_CHUNK_BYTES)
            if not chunk:
                raise EOFError("the member is cut off")
            content = self._inflater.decompress(chunk, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(content)] = content
        return len(content)
