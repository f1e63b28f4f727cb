"""Batch tokenization with a ``tokenizers`` vocabulary, caching token IDs to avoid re-encoding repeated words."""

import os
import re
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallymill.llm.batches import Ragged, split_text_batches
from tallymill.llm.words import hash_slices, word_slices

_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)])
    if letter.isalpha()
)
# Splits a space-terminated word into a prefix of Latin-1 letters (only if followed by ASCII) and the remaining suffix.
_HEAD_AND_REST = re.compile(rf"([{_LETTERS}]++(?=[\x00-\x7f])|)([^ ]*) ")
# Per-word encoding is enabled only if the tokenizer drops whitespace and encodes this text identically in both modes.
_PROBE_TEXT = (
    f" Two  words,\ta\n\nLINE... It's 3.14, isn't it. e.g. Café, ́x camelCase 中文 ({_LETTERS}) {_LETTERS} z."
    " so!! well-known mp3 snake_case a/b"
)
_SLOT_BITS = 22
_MAX_POOLED_IDS = 1 << 24
_STEP_BYTES = 1 << 19
# Lookup table indicating whether a pair of UTF-8 bytes ends with a character in _LETTERS.
_ENDS_A_LETTER = np.zeros((256, 256), bool)
for *_lead, _last in map(str.encode, _LETTERS):
    _ENDS_A_LETTER[_lead or slice(None), _last] = True


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class BatchTokenizer:
    """Encodes batches of texts without adding special tokens, truncating or padding.

    A tokenizer that lowercases and drops whitespace encodes a word identically regardless of its position.
    In that case, token IDs are cached by the word's 64-bit hash, using up to about 130 MB. A word's leading
    Latin-1 letters also bypass the expensive normalization and pre-tokenization steps and go directly to
    the model. Other tokenizers, and texts containing a special token, fall back to full-text encoding.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = self.tokenizer.pre_tokenizer is not None and not self._ids(
            " \t\n\v\f\r"
        )
        if self.by_word:
            self._special = [
                re.escape(token.content)
                for token in self.tokenizer.get_added_tokens_decoder().values()
            ]
            self._spelling = {
                ord(letter): self._as_the_model_sees(letter) for letter in _LETTERS
            }
            # Each cache slot holds a word hash and the span of its IDs in the pool (32-bit offset, 32-bit length).
            self._slots = np.zeros((1 << _SLOT_BITS, 2), np.int64)
            self._pool = np.empty(_MAX_POOLED_IDS, np.uint32)
            self._pooled = 0
            self.by_word = self._word_by_word(
                pa.array([_PROBE_TEXT])
            ).values.tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return the token IDs of each text with ``end_id`` appended."""
        rows = list(
            chain.from_iterable(map(self._rows, split_text_batches(texts, _STEP_BYTES)))
        )
        end_token = np.uint32([end_id])
        return Ragged.of(
            np.concatenate([part for row in rows for part in (row, end_token)]),
            [len(row) + 1 for row in rows],
        )

    def _rows(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.by_word:
            return [np.uint32(self._ids(text)) for text in texts.to_pylist()]
        rows = list(self._word_by_word(texts))
        if self._special:
            has_special_token = pc.match_substring_regex(
                texts, "|".join(self._special), ignore_case=True
            )
            for row_index in pc.indices_nonzero(has_special_token).to_pylist():
                rows[row_index] = np.uint32(self._ids(texts[row_index].as_py()))
        return rows

    def _word_by_word(self, texts: pa.Array) -> Ragged:
        data, starts, ends, text_starts = word_slices(texts)
        # Split off a trailing period or comma that follows a letter, which greatly reduces word cardinality.
        third_last, second_last, last = (
            np.frombuffer(data, np.uint8)[ends - offset] for offset in (3, 2, 1)
        )
        split_indices = np.flatnonzero(
            ((last == ord(".")) | (last == ord(",")))
            & _ENDS_A_LETTER[third_last, second_last]
        )
        starts, ends = np.insert(
            starts, split_indices + 1, ends[split_indices] - 1
        ), np.insert(ends, split_indices, ends[split_indices] - 1)

        spans = self._runs(data, starts, ends)
        counts = spans & 0xFFFFFFFF
        offsets = np.concatenate([[0], np.cumsum(counts)])
        token_ids = self._pool.take(
            np.repeat((spans >> 32) - offsets[:-1], counts) + np.arange(offsets[-1])
        )
        return Ragged(token_ids, offsets[np.searchsorted(starts, text_starts)])

    def _runs(self, data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the pool span of each word's token IDs. On a cache miss, encode the word and overwrite its slot."""
        if self._pooled > _MAX_POOLED_IDS * 0.9:
            self._slots[:], self._pooled = 0, 0
        hashes = hash_slices(data, starts, ends - starts).view(np.int64)
        slots = hashes & ((1 << _SLOT_BITS) - 1)
        cached_hashes, spans = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        _, unique_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[unique_indices]

        words = map(
            data.__getitem__,
            map(slice, starts[unique_misses].tolist(), ends[unique_misses].tolist()),
        )
        token_ids = self._encode_words(b" ".join([*words, b""]).decode())
        offsets = self._pooled + token_ids.offsets
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._pooled : offsets[-1]], self._pooled = (
            token_ids.values,
            offsets[-1],
        )
        new_spans = offsets[:-1] << 32 | np.diff(offsets)
        self._slots[slots[unique_misses]], spans[misses] = (
            np.column_stack([hashes[unique_misses], new_spans]),
            new_spans[inverse],
        )
        return spans

    def _encode_words(self, text: str) -> Ragged:
        """Encode each space-terminated word as the token IDs of its letter prefix followed by those of its suffix."""
        if not text:
            return Ragged.of(np.empty(0, np.uint32), [])
        prefixes, suffixes = zip(*_HEAD_AND_REST.findall(text), strict=True)
        normalized = [
            prefix if prefix.isascii() else prefix.translate(self._spelling)
            for prefix in prefixes
        ]
        prefix_tokens = list(map(self.tokenizer.model.tokenize, normalized))
        suffix_ids = list(
            map({suffix: self._ids(suffix) for suffix in set(suffixes)}.get, suffixes)
        )
        prefix_counts, suffix_counts = (
            np.fromiter(map(len, rows), np.int64)
            for rows in (prefix_tokens, suffix_ids)
        )
        token_ids = np.fromiter(
            map(attrgetter("id"), chain.from_iterable(prefix_tokens)), np.uint32
        )
        token_ids = np.insert(
            token_ids,
            np.repeat(np.cumsum(prefix_counts), suffix_counts),
            list(chain.from_iterable(suffix_ids)),
        )
        return Ragged.of(token_ids, prefix_counts + suffix_counts)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _as_the_model_sees(self, letter: str) -> str:
        if self.tokenizer.normalizer is not None:
            letter = self.tokenizer.normalizer.normalize_str(letter)
        return "".join(
            piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(letter)
        )
