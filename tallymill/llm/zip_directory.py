"""Locate the members of a ZIP or ZIP64 file using a few range reads, without extracting them."""

import io
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return len(self.signature) + struct.calcsize(self.fields)

    def parse(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if len(data) < offset + self.size or not data.startswith(
            self.signature, offset
        ):
            raise ValueError("a record of the ZIP directory is damaged")
        return struct.unpack_from(self.fields, data, offset + len(self.signature))


# Record layouts from the ZIP specification. Unused fields are skipped.
_END = _RecordFormat(
    b"PK\5\6", "<6xHIIH"
)  # entry count, central directory size and offset, comment length
_LOCATOR64 = _RecordFormat(
    b"PK\6\7", "<4xQ4x"
)  # offset of the ZIP64 end of central directory record
_END64 = _RecordFormat(
    b"PK\6\6", "<28xQQQ"
)  # entry count, central directory size and offset
_ENTRY = _RecordFormat(
    b"PK\1\2", "<4xHH8xIIHHH8xI"
)  # flags, method, sizes, name/extra/comment lengths, header offset
_LOCAL_HEADER = _RecordFormat(
    b"PK\3\4", "<22xHH"
)  # file name length, extra field length
_SEE_ZIP64 = 0xFFFFFFFF
_ZIP64_FIELD = 1
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED = 1
_UTF8_NAME = 1 << 11


class Member(NamedTuple):
    """A ZIP member and the byte range of its raw, possibly compressed, data."""

    name: str
    method: int
    offset: int
    size: int


class ByteRange(io.RawIOBase):
    """A read-only stream over a byte range of a file."""

    def __init__(self, file: pa.NativeFile, offset: int, size: int) -> None:
        self.file = file
        self.position = offset
        self.end = offset + size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read_at(
            min(len(buffer), self.end - self.position), self.position
        )
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)


def list_members(file: pa.NativeFile) -> list[Member]:
    entry_count, size, offset = _find_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(entry_count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = _ENTRY.parse(directory, pos)
        name_end = pos + _ENTRY.size + name_length
        name = directory[pos + _ENTRY.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the ZIP member {name} is encrypted")
        _, compressed_size, header_offset = _apply_zip64_extra(
            [uncompressed_size, compressed_size, header_offset],
            directory[name_end : name_end + extra_length],
        )
        local_fields_length = sum(
            _LOCAL_HEADER.parse(file.read_at(_LOCAL_HEADER.size, header_offset))
        )
        members.append(
            Member(
                name,
                method,
                header_offset + _LOCAL_HEADER.size + local_fields_length,
                compressed_size,
            )
        )
        pos = name_end + extra_length + comment_length
    return members


def iter_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, which may also hold one or more concatenated gzip streams."""
    stream = ByteRange(file, member.offset, member.size)
    chunks = iter(lambda: stream.read(1 << 18), b"")
    if member.method == DEFLATED:
        chunks = _inflate(chunks, -zlib.MAX_WBITS)
    elif member.method != STORED:
        raise ValueError(
            f"the ZIP member {member.name} uses the unsupported method {member.method}"
        )
    partial_line = b""
    for chunk in (
        _inflate(chunks, zlib.MAX_WBITS | 16) if member.name.endswith(".gz") else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _inflate(chunks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)


def _find_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_length = min(file.size(), _LOCATOR64.size + _END.size + _LONGEST_COMMENT)
    tail = file.read_at(tail_length, file.size() - tail_length)
    # The signature can also appear inside the archive comment, so only accept a record whose comment ends at EOF.
    pos = max(tail_length - _END.size + 1, 0)
    while (pos := tail.rfind(_END.signature, 0, pos + 3)) >= 0:
        *directory_info, comment_length = _END.parse(tail, pos)
        if pos + _END.size + comment_length == tail_length:
            locator_pos = pos - _LOCATOR64.size
            if locator_pos >= 0 and tail.startswith(_LOCATOR64.signature, locator_pos):
                return _END64.parse(
                    file.read_at(_END64.size, *_LOCATOR64.parse(tail, locator_pos))
                )
            return tuple(directory_info)
    raise ValueError("not a complete ZIP file: it has no end record")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field, in order."""
    while _SEE_ZIP64 in values and len(extra) >= 4:
        field_id, length = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values
