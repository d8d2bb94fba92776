"""The framing of WARC 1.1 records (ISO 28500), and the files that tasks read and write."""

import base64
import hashlib
import io
import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import urlsplit

import pyarrow.fs

RECORD_END = b"\r\n\r\n"

_BUFFER_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """An archive is cut short or holds something that is no record."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialize_record(fields: dict[str, object], block: bytes) -> bytes:
    """A whole record. Fields that are None are left out."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next record's header as written, and its fields by lower-case name; None at the end of the stream."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a record, found {line[:40]!r}")
    header, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES)) not in (b"\r\n", b"\n"):
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise CorruptArchiveError("a record's header does not end")
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            fields[name := name.lower()] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no Content-Length")
    return bytes(header + line), fields


def read_block(stream: BinaryIO, fields: dict[str, str]) -> Iterator[bytes]:
    """The block that follows a header, in pieces of bounded size."""
    left = int(fields["content-length"])
    while left:
        piece = stream.read(min(left, _BUFFER_BYTES))
        if not piece:
            raise CorruptArchiveError("a record is cut short")
        left -= len(piece)
        yield piece


def open_file(path: str) -> BinaryIO:
    """Open a file on any file system that Arrow supports, for reading and seeking."""
    files, inner = _resolve_filesystem(path)
    return io.BufferedReader(files.open_input_file(inner), _BUFFER_BYTES)


@contextmanager
def create_file(path: str) -> Iterator[BinaryIO]:
    """Write a file that appears whole or not at all, so that a task may fail or run twice."""
    files, inner = _resolve_filesystem(path)
    folder = posixpath.dirname(inner)
    draft = f"{folder}/_draft-{uuid.uuid4().hex}"
    files.create_dir(folder)
    stream = files.open_output_stream(
        draft, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        files.delete_file(draft)
        raise
    files.move(draft, inner)


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme = urlsplit(path).scheme
    if scheme in ("", "file"):
        return pyarrow.fs.LocalFileSystem(), os.path.abspath(
            path.removeprefix("file://").removeprefix("file:")
        )
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
