"""Read and write a corpus's token IDs as compressed binary files, sorted by ascending ``doc_id``.

Each file is a sequence of blocks, and documents never span blocks. The block format is::

    "TID1", document count (u32), table bytes (u32), encoded token ID bytes (u64), CRC-32 of the token IDs (u32)
    document table, zlib-compressed: document IDs, their null flags and token counts (all i64)
    token IDs, encoded with ``range_coder``
    CRC-32 of all of the above (u32)

All integers are little-endian. The manifest indexes the blocks so they can be read in parallel by byte range.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import files, range_coder
from tallymill.llm.batches import Batches, Columns, Ragged, split_batches, map_batches
from tallymill.llm.corpus import text_version, select_texts
from tallymill.llm.tokenizing import BatchTokenizer
from tallymill.operators.sizing import estimate_input_bytes, get_shuffle_partitions

_MAGIC = b"TID1"
_HEADER = "<4sIIQI"
_HEADER_BYTES = struct.calcsize(_HEADER)
_PART_BYTES, _MAX_PARTS = 256 << 20, 1 << 20
_MANIFEST_SCHEMA = (
    "file string, part int, offset bigint, size bigint, ids_before bigint, n_ids bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    *,
    end_id: int,
    parts: int | None = None,
    block_text_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text, append ``end_id`` and write the token IDs to a new directory shared by all executors.

    Documents are range-partitioned into ``parts`` partitions and written in blocks covering about
    ``block_text_bytes`` of text; a longer text produces a larger block. An empty or null text is encoded
    as just ``end_id``. Null document IDs sort first, ties are broken deterministically by text, and
    duplicate rows are preserved.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sorted_docs = (
        select_texts(docs)
        .withColumn("version", text_version())
        .repartitionByRange(parts or _partition_count(docs), "doc_id", "version")
        .sortWithinPartitions("doc_id", "version")
    )
    write = partial(
        _write_partition,
        folder=str(folder),
        definition=definition,
        end_id=end_id,
        limit=block_text_bytes,
    )
    files.write_manifest(map_batches(sorted_docs, write, _MANIFEST_SCHEMA), folder)


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` and ``start``, its token offset within the dataset.

    If ``packed`` is set, the IDs are returned as little-endian uint32 bytes. A corrupt block fails the read.
    """
    manifest = files.read_manifest(spark, folder)
    # Collects only one count per write task to the driver.
    token_counts = dict(sorted(manifest.groupBy("part").agg(F.sum("n_ids")).collect()))
    part_starts = spark.sparkContext.broadcast(
        dict(zip(token_counts, accumulate(token_counts.values(), initial=0)))
    )
    read = partial(_read_blocks, part_starts=part_starts, packed=packed)
    schema = (
        f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<bigint>'}"
    )
    return map_batches(
        manifest.repartition(get_shuffle_partitions(manifest)), read, schema
    )


def pack_block(doc_ids: pa.Array, token_ids: Ragged) -> bytes:
    columns = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
        token_ids.lengths,
    ]
    table = zlib.compress(np.array(columns, "<i8").tobytes())
    encoded = range_coder.encode(token_ids.values)
    block = (
        struct.pack(
            _HEADER,
            _MAGIC,
            len(doc_ids),
            len(table),
            len(encoded),
            _checksum(token_ids.values),
        )
        + table
        + encoded
    )
    return block + zlib.crc32(block).to_bytes(4, "little")


def unpack_block(block: bytes) -> tuple[pa.Array, Ragged]:
    if (
        not block.startswith(_MAGIC)
        or zlib.crc32(block[:-4]).to_bytes(4, "little") != block[-4:]
    ):
        raise ValueError("the stored bytes of a token block fail their checksum")
    _, num_docs, table_bytes, encoded_bytes, checksum = struct.unpack_from(
        _HEADER, block
    )
    table_end = _HEADER_BYTES + table_bytes
    table = np.frombuffer(zlib.decompress(block[_HEADER_BYTES:table_end]), "<i8")
    doc_ids, is_null, lengths = table.reshape(3, num_docs)
    token_ids = range_coder.decode(block[table_end : table_end + encoded_bytes])
    if _checksum(token_ids) != checksum:
        raise ValueError("the decoded ids of a token block fail their checksum")
    return pa.array(doc_ids, mask=is_null > 0), Ragged.of(token_ids, lengths)


def _partition_count(docs: DataFrame) -> int:
    """Choose a partition count that favors large partitions, since tasks speed up as the tokenizer cache warms.

    An input of unknown size is treated as very large and falls back to the shuffle partition count.
    """
    num_partitions = math.ceil(estimate_input_bytes(docs) / _PART_BYTES)
    return (
        get_shuffle_partitions(docs)
        if num_partitions > _MAX_PARTS
        else max(num_partitions, docs.sparkSession.sparkContext.defaultParallelism)
    )


def _checksum(token_ids: np.ndarray) -> int:
    return zlib.crc32(token_ids.astype("<u4", copy=False))


def _write_partition(
    batches: Batches, folder: str, definition: Broadcast, end_id: int, limit: int
) -> Iterator[Columns]:
    block_batches = split_batches(batches, limit)
    if (first_batch := next(block_batches, None)) is None:
        return
    tokenizer = BatchTokenizer(definition.value)
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    filename, file = files.create(folder, ".tid")
    with file:
        for batch in chain([first_batch], block_batches):
            token_ids, byte_offset = (
                tokenizer.encode(batch["text"], end_id),
                file.tell(),
            )
            size = file.write(pack_block(batch["doc_id"], token_ids))
            yield [filename], [partition_id], [byte_offset], [size], [token_offset], [
                len(token_ids.values)
            ]
            token_offset += len(token_ids.values)


def _read_blocks(
    batches: Batches, part_starts: Broadcast, packed: bool
) -> Iterable[Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_random_access(entry["path"]) as file:
            block = file.read_at(entry["size"], entry["offset"])
        try:
            doc_ids, token_ids = unpack_block(block)
        except ValueError as exc:
            raise ValueError(f"{entry['path']}, byte {entry['offset']}: {exc}") from exc
        starts = (
            part_starts.value[entry["part"]]
            + entry["ids_before"]
            + token_ids.offsets[:-1]
        )
        yield doc_ids, starts, (
            [row.astype("<u4", copy=False).tobytes() for row in token_ids]
            if packed
            else token_ids.to_arrow()
        )
