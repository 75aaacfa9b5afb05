"""Streaming parser and serializer for WARC 1.1 (ISO 28500) records."""

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"


class Record(NamedTuple):
    """A WARC record's header fields and content block.

    Field names are lowercased, and the values of repeated fields are joined with a space.
    """

    fields: dict[str, str]
    block: bytes

    def head_and_payload(self) -> tuple[bytes, bytes]:
        """Split the block into its head (HTTP headers or named fields) and its payload."""
        content_type = self.fields.get("content-type", "").lower()
        if content_type.startswith("application/warc-fields"):
            return self.block, b""
        if content_type.startswith("application/http"):
            head, _, payload = self.block.partition(_BLANK_LINE)
            return head, payload
        return b"", self.block


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Compress a record as a separate gzip member, so a reader can start at any record."""
    lines = "".join([f"{name}: {value}\r\n" for name, value in fields.items()])
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    return zlib.compress(b"".join([header, block, _BLANK_LINE]), level=1, wbits=31)


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Parse a decompressed stream, raising ValueError on a malformed or truncated record."""
    while version := stream.readline():
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = _parse_fields(stream)
        if not fields.get("content-length", "").isdigit():
            raise ValueError("a record has no Content-Length")
        length = int(fields["content-length"])
        if len(block := stream.read(length)) < length:
            raise ValueError("the last record is cut off")
        yield Record(fields, block)


def _parse_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while line := stream.readline().decode("utf-8", "replace").rstrip():
        # A line that starts with whitespace continues the previous field.
        if line[0] not in " \t":
            name, _, line = line.partition(":")
            name = name.lower()
        fields[name] = (
            f"{fields[name]} {line.lstrip()}" if name in fields else line.lstrip()
        )
    return fields
