"""Vectorised 64-bit hashing of words and word n-grams over batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.batches import Ragged

_SPACE = ord(" ")
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONGEST_VECTORISED_WORD = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one item."""
    return mix64((hashes + 1) * _ODD_MULTIPLIER + items)


def word_hashes(texts: pa.Array, separators: str = string.whitespace) -> Ragged:
    """Split each text on ASCII ``separators``, lowercase A-Z and hash each word."""
    data, starts, ends, text_offsets = word_slices(texts, separators)
    return Ragged(
        hash_slices(data, starts, ends - starts), np.searchsorted(starts, text_offsets)
    )


def word_slices(
    texts: pa.Array, separators: str = string.whitespace
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a lowercased byte buffer of all texts, with its word start, word end and text start offsets."""
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    padded_texts = Ragged.utf8(pc.binary_replace_slice(texts, 0, 0, " "))
    data = padded_texts.values.tobytes().translate(translation_table) + b" " * 8
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return data, boundaries[0::2], boundaries[1::2], padded_texts.offsets


def window_hashes(
    words: Ragged, window_size: int, *, keep_short: bool = False
) -> Ragged:
    """Hash each sliding window of ``window_size`` words, in order.

    With ``keep_short``, a non-empty row shorter than the window produces a single hash.
    """
    lengths = words.lengths
    pad_width = window_size - 1
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), 0)
    hashes = np.zeros(max(len(padded) - pad_width, 0), np.uint64)
    for shift in range(window_size):
        hashes *= _ODD_MULTIPLIER
        hashes += padded[shift : shift + len(hashes)]
    window_counts = np.maximum(
        lengths - pad_width, np.minimum(lengths, int(keep_short))
    )
    mask_run_lengths = np.column_stack(
        [window_counts, lengths + pad_width - window_counts]
    ).ravel()
    valid_mask = np.repeat(np.tile([True, False], len(window_counts)), mask_run_lengths)
    return Ragged.of(mix64(hashes[valid_mask[: len(hashes)]]), window_counts)


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes."""
    sorted_rows = map(
        np.sort, window_hashes(word_hashes(texts), shingle_size, keep_short=True)
    )
    return [
        np.concatenate([row[:1], row[1:][row[1:] != row[:-1]]]) for row in sorted_rows
    ]


def hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte slices in vectorised 8-byte steps. Long slices, which are rare, are hashed individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = sizes.astype(np.uint64) * _ODD_MULTIPLIER
    for offset in range(0, _LONGEST_VECTORISED_WORD, 8):
        active = np.flatnonzero(sizes > offset) if offset else slice(None)
        excess_bits = 8 * np.maximum(offset + 8 - sizes[active], 0).astype(np.uint64)
        hashes[active] = mix64(
            hashes[active] ^ (uint64_view[starts[active] + offset] << excess_bits)
        )
    for index in np.flatnonzero(sizes > _LONGEST_VECTORISED_WORD):
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + sizes[index]]
        )
    return hashes
