"""Serialize and parse WARC records (ISO 28500), and resolve the file systems that tasks use for archive I/O."""

import base64
import gzip
import hashlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow import fs

_MAX_HEADER_LINE_BYTES = 1 << 26
_READ_BYTES = 1 << 24
_COMPRESSION_LEVEL = 4


class CorruptArchiveError(ValueError):
    """Raised when a WARC record is malformed or truncated."""


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to any record."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block),
        _COMPRESSION_LEVEL,
        mtime=0,
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield each record's header fields (names lowercased) and block, holding one record in memory at a time."""
    while line := stream.readline(_MAX_HEADER_LINE_BYTES):
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError("a record doesn't begin with its version")
        fields: list[tuple[str, str]] = []
        while (
            header_line := stream.readline(_MAX_HEADER_LINE_BYTES).decode(
                errors="replace"
            )
        ).strip():
            if header_line[0] in " \t" and fields:
                fields[-1] = (
                    fields[-1][0],
                    f"{fields[-1][1]} {header_line.strip()}".strip(),
                )
            else:
                name, _, value = header_line.partition(":")
                fields.append((name.strip().lower(), value.strip()))
        length = dict(fields).get("content-length", "")
        if not length.isdecimal():
            raise CorruptArchiveError("a record has no length")
        yield fields, _read_exactly(stream, int(length))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified Hadoop URI with an unescaped path."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    parts = urlsplit(f"{scheme}:{quote(rest, safe='/:@')}")
    return fs.FileSystem.from_uri(
        parts._replace(scheme="s3" if scheme == "s3a" else scheme).geturl()
    )


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes in chunks so that a corrupt length can't force an allocation larger than the file."""
    chunks = []
    while size:
        if not (chunk := stream.read(min(size, _READ_BYTES))):
            raise CorruptArchiveError("a record is cut off")
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
