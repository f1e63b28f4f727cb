"""Parse and serialize individual records in the WARC 1.1 web archive format."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class Record(NamedTuple):
    """A record's WARC headers, HTTP headers (if any) and payload. Header names are lowercased."""

    fields: dict[str, str]
    http_fields: dict[str, str]
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield all records from an uncompressed stream. Blocks are read by Content-Length, so they may contain any bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("expected the start of a WARC record")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = _fields(b"".join(header_lines))
        length = fields.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError("a WARC record is cut off")
        if fields.get("content-type", "").startswith("application/http"):
            http_header, *payload = _BLANK_LINE.split(block, maxsplit=1)
            yield Record(
                fields, _fields(http_header.partition(b"\n")[2]), b"".join(payload)
            )
        else:
            yield Record(fields, {}, block)


def _fields(header: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {
        name.strip().lower(): value.strip(" \t\r")
        for name, colon, value in pairs
        if colon
    }
