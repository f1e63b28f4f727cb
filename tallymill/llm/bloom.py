"""A size-bounded Bloom filter over a column of 64-bit hashes, built with Spark and probed with NumPy."""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 22

# The low bits of a hash select a word. The 6-bit fields at these offsets select three bits within that word.
_BIT_FIELDS = (40, 46, 52)


def build(df: DataFrame, column: str, hashes_per_word: int = 1) -> np.ndarray:
    """Build a filter sized by ``hashes_per_word``, up to 32 MB. Beyond that, only the false positive rate grows."""
    num_words = min(1 << (df.count() // hashes_per_word).bit_length(), MAX_WORDS)
    bit_positions = [
        (F.shiftright(column, offset).bitwiseAND(63)).cast("int")
        for offset in _BIT_FIELDS
    ]
    masks = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    bits_df = df.select(
        F.col(column).bitwiseAND(num_words - 1).alias("word"),
        F.explode(F.array(*masks)).alias("bit"),
    )
    nonzero_words = bits_df.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def passing(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that match the filter. False positives are possible; false negatives are not."""
    hashes = hashes.view(np.int64)
    masks = reduce(
        operator.or_, (1 << (hashes >> offset & 63) for offset in _BIT_FIELDS)
    )
    return np.flatnonzero(words.take(hashes & (len(words) - 1)) & masks == masks)
