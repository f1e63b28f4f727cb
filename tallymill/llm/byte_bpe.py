"""Byte-level BPE encoding and decoding with a ``.tiktoken`` rank file.

Text is pre-tokenized into pieces with a regex, and each piece's bytes are merged by rank. Long texts are
split into overlapping chunks that are pre-tokenized in parallel, assuming each chunk starts on a piece
boundary. A wrong assumption only affects the leading pieces, because the regex has no lookbehind: once
adjacent chunks share a boundary, they agree on all later ones. Chunks are stitched at these shared
boundaries, so the result is identical to pre-tokenizing the whole text.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain, groupby, repeat
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    Batches,
    Columns,
    Ragged,
    split_batches,
    make_arrow_udf,
    map_batches,
    run_starts,
)
from tallymill.llm.byte_merges import Merges
from tallymill.llm.corpus import select_texts

# Pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of trailing pieces in a chunk that subsequent text could change, e.g. when "'" and "l" become "'ll".
_UNSTABLE_PIECES = 2
_BATCH_BYTES, _ROW_BYTES = 6 << 20, 64
_SYMBOL = "\N{REPLACEMENT CHARACTER}"
_ENCODED_SCHEMA = "doc_id bigint, ids array<int>"


@dataclass(frozen=True)
class Vocabulary:
    """Pre-tokenizer and BPE merge rules. Letters and digits that match ``too_new`` are treated as symbols."""

    merges: Merges
    splitter: regex.Pattern
    too_new: re.Pattern

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        pairs = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        merges = Merges({base64.b64decode(token): int(rank) for token, rank in pairs})
        return cls(
            merges, regex.compile(SPLIT_PATTERN), _characters_unknown_to_tiktoken()
        )

    def piece_sizes(self, text: str) -> np.ndarray:
        """Pre-tokenize the text and return the length of each piece in characters."""
        if len(text.encode("latin-1", "ignore")) < len(text):
            text = self.too_new.sub(_SYMBOL, text)
        return np.fromiter(map(len, self.splitter.findall(text)), np.int32)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    chunk_chars: int = 16_384,
    overlap: int = 256,
) -> DataFrame:
    """Encode each text as token ``ids``, matching tiktoken without special tokens. Null or empty text has no tokens.

    Chunks start every ``chunk_chars`` characters and overlap by ``overlap`` characters. Neither setting affects
    the result. Texts that fit in one chunk skip both stitching and the shuffle.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    corpus = select_texts(docs)
    is_short = F.octet_length("text") <= chunk_chars + overlap

    def chunk_texts(batches: Batches) -> Iterator[Columns]:
        for row in chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches)
        ):
            starts = range(0, len(row["text"]), chunk_chars)
            chunks = [
                row["text"][start : start + chunk_chars + overlap] for start in starts
            ]
            yield [row["doc_id"]] * len(starts), [row["row_key"]] * len(
                starts
            ), starts, chunks

    @make_arrow_udf(docs, "array<int>")
    def piece_sizes(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [vocab_bc.value.piece_sizes(chunk.as_py()) for chunk in chunks],
            pa.list_(pa.int32()),
        )

    long_texts = corpus.filter(~is_short).withColumn(
        "row_key", F.xxhash64("doc_id", "text")
    )
    chunks = map_batches(
        long_texts,
        chunk_texts,
        "doc_id bigint, row_key bigint, start bigint, chunk string",
    )
    # The groupBy counts duplicate rows, and its shuffle also distributes the chunks across tasks.
    pretokenized = (
        chunks.groupBy(chunks.columns).count().withColumn("sizes", piece_sizes("chunk"))
    )
    by_doc = pretokenized.repartition("row_key").sortWithinPartitions(
        "row_key", "doc_id", "start"
    )
    stitched = map_batches(
        by_doc,
        partial(_encode_stitched, shared=vocab_bc, chunk_chars=chunk_chars),
        _ENCODED_SCHEMA,
    )
    return map_batches(
        corpus.filter(is_short),
        partial(_encode_whole, shared=vocab_bc),
        _ENCODED_SCHEMA,
    ).union(stitched)


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and ``decoded`` (the concatenated raw token bytes).

    A null ``ids`` array decodes to null. A null or out-of-vocabulary id within an array fails the job.
    """
    tokens_bc = df.sparkSession.sparkContext.broadcast(
        vocabulary.merges.tokens.cast(pa.binary())
    )

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["ids"]
            try:
                token_bytes = tokens_bc.value.take(ids.flatten())
            except IndexError:
                token_bytes = pa.nulls(1)
            if token_bytes.null_count:
                raise ValueError("a token id is null or not in the vocabulary")
            rows = pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]),
                token_bytes,
                mask=ids.is_null(),
            )
            yield batch["doc_id"], ids, pc.binary_join(rows, b"")

    ids_df = df.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("ids").cast("array<int>").alias("ids"),
    )
    return map_batches(ids_df, decode, f"{_ENCODED_SCHEMA}, decoded binary")


def stitch_chunks(
    text: str, chunks: Iterable[tuple[int, np.ndarray]], vocabulary: Vocabulary
) -> np.ndarray:
    """Reconstruct the piece sizes of the full text from each chunk's start offset and piece sizes.

    If a piece is longer than the overlap, adjacent chunks share no boundary. The text is then re-split from the
    last confirmed boundary, but only once the pending text has doubled since the last attempt or the text ends.
    """
    confirmed_sizes = [np.empty(0, np.int32)]
    confirmed_end = 0
    last_attempt_end = 0
    for start, sizes in chunks:
        boundaries = start + np.cumsum(np.insert(sizes, 0, 0))
        matches = np.flatnonzero(boundaries == confirmed_end)
        end = boundaries[-1]
        if len(matches):
            sizes = sizes[matches[0] :]
        elif end == len(text) or end - confirmed_end >= 2 * (
            last_attempt_end - confirmed_end
        ):
            sizes = vocabulary.piece_sizes(text[confirmed_end:end])
            last_attempt_end = end
        else:
            continue
        confirmed_sizes.append(sizes if end == len(text) else sizes[:-_UNSTABLE_PIECES])
        confirmed_end += int(confirmed_sizes[-1].sum())
    return np.concatenate(confirmed_sizes)


def _encode_whole(batches: Batches, shared: Broadcast) -> Iterator[Columns]:
    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    return _encode(
        ((doc_id, text, shared.value.piece_sizes(text)) for doc_id, text in rows),
        shared.value.merges,
    )


def _encode_stitched(
    batches: Batches, shared: Broadcast, chunk_chars: int
) -> Iterator[Columns]:
    def reassemble_texts() -> Iterator[tuple[int | None, str, np.ndarray]]:
        chunks = (
            row | {"sizes": sizes.values.to_numpy()}
            for batch in split_batches(batches, column="chunk")
            for row, sizes in zip(
                batch.drop_columns("sizes").to_pylist(), batch["sizes"], strict=True
            )
        )
        for (_, doc_id, row_count), group in groupby(
            chunks, itemgetter("row_key", "doc_id", "count")
        ):
            group = list(group)
            text = "".join(chunk["chunk"][:chunk_chars] for chunk in group)
            sizes = stitch_chunks(
                text, map(itemgetter("start", "sizes"), group), shared.value
            )
            yield from repeat((doc_id, text, sizes), row_count)

    return _encode(reassemble_texts(), shared.value.merges)


def _encode(
    rows: Iterator[tuple[int | None, str, np.ndarray]], merges: Merges
) -> Iterator[Columns]:
    """Encode ``(doc_id, text, piece_sizes)`` rows in batches of a few megabytes."""
    for first_row in rows:
        batch = [first_row]
        remaining_bytes = _BATCH_BYTES - len(first_row[1])
        while remaining_bytes > 0 and (row := next(rows, None)):
            batch.append(row)
            remaining_bytes -= len(row[1]) + _ROW_BYTES
        doc_ids, batch_texts, sizes = zip(*batch, strict=True)
        data = np.frombuffer("".join(batch_texts).encode(), np.uint8)
        offsets = np.cumsum(np.concatenate([[0], *sizes]))
        # Convert character offsets to byte offsets by adding the number of preceding UTF-8 continuation bytes.
        continuation_indices = np.flatnonzero(data & 0xC0 == 0x80)
        offsets += np.searchsorted(
            continuation_indices - np.arange(len(continuation_indices)),
            offsets,
            side="right",
        )
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        ids = merges.encode(pieces)
        yield doc_ids, pa.ListArray.from_arrays(
            ids.offsets.take(np.cumsum([0, *map(len, sizes)])), ids.values
        )


@cache
def _characters_unknown_to_tiktoken() -> re.Pattern:
    """Build a regex for letters and digits newer than tiktoken's Unicode version, which it treats as symbols."""
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    alnum_pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    alnum = regex.findall(alnum_pattern, all_chars)
    probe = tiktoken.Encoding(
        "probe", pat_str=alnum_pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    codepoints = np.array(
        sorted(
            map(
                ord,
                set(alnum) - set(bytes(probe.encode_ordinary("".join(alnum))).decode()),
            )
        ),
        int,
    )
    runs = Ragged(
        codepoints,
        np.append(run_starts(codepoints - np.arange(len(codepoints))), len(codepoints)),
    )
    ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    return re.compile(f"[{_SYMBOL}{ranges}]")
