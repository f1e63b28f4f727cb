import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.llm import bloom
from tallymill.llm.batches import Ragged, split_text_batches, map_groups
from tallymill.llm.words import window_hashes, word_hashes
from tests.llm.samples import words_of
from tests.support import values

TEXTS = st.lists(
    st.lists(
        st.sampled_from(["a", "A", "é", "É", "\0", " ", "\n", "abcdefgh" * 2])
    ).map("".join),
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4), st.booleans())
def test_hashes_match_if_and_only_if_ngrams_match(texts, width, keep_short):
    hashed = window_hashes(
        word_hashes(pa.array(["skipped", *texts], pa.string())[1:]),
        width,
        keep_short=keep_short,
    )
    pairs = set()
    for words, hashes in zip(map(words_of, texts), hashed, strict=True):
        ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        pairs.update(
            zip(
                ngrams or [tuple(words)] * (keep_short and bool(words)),
                hashes.tolist(),
                strict=True,
            )
        )
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


def test_batches_split_on_row_boundaries_and_preserve_all_rows():
    texts = pa.array(["a" * 1_500_000, "", "b" * 5_000_000, "c", "d" * 2_000_000])
    batches = list(split_text_batches(texts))
    assert len(batches) == 3 and pa.concat_arrays(batches) == texts


def test_sums_of_empty_rows_are_zero():
    assert Ragged.of(np.arange(4), [0, 3, 0, 1, 0]).sums(
        np.array([1, 2, 3, 4])
    ).tolist() == [0, 6, 0, 4, 0]


def test_map_groups_passes_complete_sorted_groups_across_batches(spark):
    def summarize_group(batches):
        ids = pa.concat_batches(batches)["id"].to_pylist()
        yield [len(ids)], [ids == sorted(ids)]

    df = spark.range(1_000).withColumn("key", F.col("id") % 4)
    assert (
        values(
            map_groups(df, "key", summarize_group, "size int, ordered boolean", ["id"])
        )
        == [(250, True)] * 4
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    matched_indices = bloom.passing(
        bloom.build(hashes.filter("id < 1000"), "hash"),
        hashes.toArrow()["hash"].to_numpy(),
    )
    assert set(range(1_000)) <= set(matched_indices) and len(matched_indices) < 1_030
