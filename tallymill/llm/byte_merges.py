"""BPE merge step: repeatedly merge the adjacent pair that forms the lowest-rank token, leftmost first on ties."""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.batches import Ragged

_MAX_VECTORISED_PIECE_BYTES = 48
_NO_TOKEN = np.iinfo(np.int32).max


class Merges:
    """Encodes pre-tokenized pieces as token ids. A token's id is its rank, and every single byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.ranks = ranks
        self.tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(np.array(list(pair_ranks), np.int64))
        self._pair_ids = np.array([*pair_ranks.values(), _NO_TOKEN], np.int32)

    def encode(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return each piece's token ids. Pieces are deduplicated, and those already in the vocabulary skip merging."""
        encoded = pieces.dictionary_encode()
        distinct = Ragged.utf8(encoded.dictionary)
        token_ids = pc.index_in(encoded.dictionary, self.tokens)
        is_token = token_ids.is_valid().to_numpy(zero_copy_only=False)
        sizes = np.where(is_token, 0, distinct.lengths)
        results = [
            (np.flatnonzero(is_token), token_ids.drop_null().to_numpy()[:, None]),
            *self._merge_short(distinct, sizes),
        ]
        for index in np.flatnonzero(sizes > _MAX_VECTORISED_PIECE_BYTES):
            results.append(
                (
                    [index],
                    np.array(
                        [self._merge_long(encoded.dictionary[index].as_py())], np.int32
                    ),
                )
            )
        lengths = np.concatenate([np.full(*ids.shape) for _, ids in results])
        id_lists = Ragged.of(
            np.concatenate([ids.ravel() for _, ids in results]), lengths
        ).to_arrow()
        return id_lists.take(
            np.argsort(np.concatenate([indices for indices, _ in results]))
        ).take(encoded.indices)

    def _merge_short(
        self, pieces: Ragged, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Vectorize merges over pieces with equal part counts. Yield the indices and token ids of finished pieces."""
        indices = np.empty(0, np.intp)
        parts, ranks = (
            np.empty((0, width), np.int32)
            for width in (_MAX_VECTORISED_PIECE_BYTES, _MAX_VECTORISED_PIECE_BYTES - 1)
        )
        for size in range(_MAX_VECTORISED_PIECE_BYTES, 1, -1):
            new_indices = np.flatnonzero(sizes == size)
            new_parts = self._byte_ids[
                pieces.values[pieces.offsets[new_indices, None] + np.arange(size)]
            ]
            indices, parts = np.concatenate([indices, new_indices]), np.concatenate(
                [parts, new_parts]
            )
            ranks = np.concatenate(
                [ranks, self._join(new_parts[:, :-1], new_parts[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            token = ranks[np.arange(len(merge_pos)), merge_pos]
            done = token == _NO_TOKEN
            yield indices[done], parts[done]
            indices, parts, ranks, merge_pos, token = (
                arr[~done] for arr in (indices, parts, ranks, merge_pos, token)
            )

            rows = np.arange(len(merge_pos))
            before_merge = np.arange(size - 1) < merge_pos[:, None]
            parts = np.where(before_merge, parts[:, :-1], parts[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            parts[rows, merge_pos] = token
            for left in (np.maximum(merge_pos - 1, 0), np.minimum(merge_pos, size - 3)):
                ranks[rows, left] = self._join(parts[rows, left], parts[rows, left + 1])

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_indices = self._pairs.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return self._pair_ids[pair_indices].reshape(left.shape)

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece with a heap in O(n log n). Parts are indexed by start offset; end 0 marks a removed part."""
        get_rank, size = self.ranks.get, len(piece)
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            if not 0 < (middle := ends[start]) < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if (
                start
                and (rank := get_rank(piece[prev_starts[start] : end])) is not None
            ):
                heapq.heappush(heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]
