"""Compact binary serialisation of uint64 matrices, for tasks that exchange them through a shuffle.

The encoding is lossless. Before compression, a small value takes two bytes and any other takes ten.
"""

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import Columns, Ragged, run_starts

ESCAPE = 0xFFFF  # Sentinel for values at least this large, which are stored separately as uint64

_HEADER = struct.Struct("<3Q")

# A matrix may be passed as a sequence of rows, which avoids the copy needed to stack them.
_Matrix = np.ndarray | Sequence[np.ndarray]


def pack(matrix: _Matrix, offsets: np.ndarray) -> pa.Array:
    """Serialise the matrix columns between each pair of consecutive ``offsets`` into one compressed payload."""
    codec, packed = pa.Codec("zstd", 1), []
    for start, end in pairwise(offsets.tolist()):
        chunk = np.concatenate([row[start:end] for row in matrix])
        narrow, overflow_indices = _encode_uint16(chunk)
        body = b"".join(
            [
                narrow.astype(np.uint8),
                (narrow >> 8).astype(np.uint8),
                chunk[overflow_indices],
            ]
        )
        packed.append(
            _HEADER.pack(len(matrix), end - start, len(body))
            + codec.compress(body, asbytes=True)
        )
    return pa.array(packed, pa.binary())


def pack_by_destination(destinations: np.ndarray, matrix: _Matrix) -> Columns:
    """Return each distinct destination with its packed columns. The columns must be sorted by destination."""
    starts = run_starts(destinations)
    return destinations[starts].astype(np.int32), pack(
        matrix, np.append(starts, len(destinations))
    )


def unpack(packed: Iterable[pa.Scalar]) -> Iterator[np.ndarray]:
    """Deserialise each payload into a matrix."""
    codec = pa.Codec("zstd")
    for payload in packed:
        n_rows, n_cols, body_size = _HEADER.unpack_from(data := payload.as_buffer())
        body = np.frombuffer(
            codec.decompress(data[_HEADER.size :], body_size, asbytes=True), np.uint8
        )
        count = n_rows * n_cols
        narrow = body[count : 2 * count].astype(np.uint16) << 8 | body[:count]
        yield _decode_uint16(narrow, body[2 * count :].view(np.uint64)).reshape(
            n_rows, n_cols
        )


def pack_rows(rows: Ragged) -> tuple[pa.Array, pa.Array]:
    """Encode each row as two uncompressed binary values: its uint16 encoding and its uint64 overflow values."""
    narrow, overflow_indices = _encode_uint16(rows.values)
    return _to_binary_array(narrow, rows.offsets), _to_binary_array(
        rows.values[overflow_indices], np.searchsorted(overflow_indices, rows.offsets)
    )


def unpack_rows(narrow: pa.Array, overflow: pa.Array) -> Ragged:
    rows = Ragged.utf8(narrow)
    return Ragged(
        _decode_uint16(
            rows.values.view(np.uint16), Ragged.utf8(overflow).values.view(np.uint64)
        ),
        rows.offsets // 2,
    )


def _encode_uint16(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    narrow = values.astype(np.uint16)
    overflow_indices = np.flatnonzero(values >= ESCAPE)
    narrow[overflow_indices] = ESCAPE
    return narrow, overflow_indices


def _decode_uint16(narrow: np.ndarray, overflow: np.ndarray) -> np.ndarray:
    values = narrow.astype(np.uint64)
    values[np.flatnonzero(narrow == ESCAPE)] = overflow
    return values


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
