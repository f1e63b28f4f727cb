import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallymill.llm import jobs, range_coder
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokenizing import BatchTokenizer, vocabulary_path
from tests.llm.samples import make_documents, make_edge_case_rows, prose
from tests.support import sort_rows, query, values

VOCABULARY_FILE = vocabulary_path(jobs.WORD_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(VOCABULARY_FILE))


def reference_token_ids(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.integers(0, 5) | st.integers(0, 2**32 - 1), min_size=1, max_size=60),
    st.integers(1, 30),
)
def test_range_coder_round_trips_arbitrary_ids(pattern, repeats):
    ids = np.array(pattern * repeats, np.uint32)
    assert np.array_equal(range_coder.decode(range_coder.encode(ids)), ids)


def make_markov_chain(order, length):
    """Generate uniformly distributed IDs, each determined by the previous ``order`` IDs."""
    ids = [1] * max(order, 1)
    while len(ids) < length:
        ids.append((ids[-1] * 3 + (ids[-2] * 5 if order == 2 else 7)) % 101)
    return np.array(ids, np.uint32)


@pytest.mark.parametrize(
    ("ids", "most_bits"),
    [
        (np.random.default_rng(0).geometric(0.5, 300_000).astype(np.uint32), 2.3),
        (make_markov_chain(1, 300_000), 0.5),
        (make_markov_chain(2, 300_000), 1.2),
    ],
)
def test_range_coder_compresses_each_context_order(ids, most_bits):
    encoded = range_coder.encode(ids)
    assert (
        np.array_equal(range_coder.decode(encoded), ids)
        and 8 * len(encoded) / len(ids) < most_bits
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_word_cache_does_not_change_token_ids(name, by_word):
    tokenizer = BatchTokenizer(vocabulary_path(name).read_text(encoding="utf-8"))
    assert tokenizer.by_word == by_word

    @settings(deadline=None, database=None, max_examples=500)
    @given(
        st.lists(
            st.sampled_from([*"aZéÉßÿ-_/\x00\x1c\x7f.,!' \n3́ ", "'s", "<|endoftext|>"])
            | st.text()
        ).map("".join)
    )
    def assert_matches_reference(text):
        expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert tokenizer.encode(pa.array([text]), 1).values.tolist() == [*expected, 1]

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        *((doc_id, prose(doc_id, 50)) for doc_id in range(-5, 200)),
        *make_edge_case_rows(),
    ]
    write_token_files(
        make_documents(rows),
        str(tmp_path),
        VOCABULARY_FILE,
        end_id=1,
        parts=4,
        block_text_bytes=3_000,
    )
    # Simulate a partially written file left by a lost executor.
    (tmp_path / "000000-lost.tid").write_bytes(b"TID1")
    results = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in results) == sort_rows(
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    )
    assert [(row.doc_id,) for row in results] == sort_rows(
        (doc_id,) for doc_id, _ in rows
    )
    assert [row.start for row in results] == list(
        accumulate((len(row.ids) for row in results), initial=0)
    )[:-1]


def test_corrupt_block_raises_checksum_error(spark, tmp_path):
    write_token_files(
        make_documents([(1, prose(1, 500))]), str(tmp_path), VOCABULARY_FILE, end_id=1
    )
    [file] = tmp_path.glob("*.tid")
    data = bytearray(file.read_bytes())
    data[len(data) // 2] ^= 1  # Flip one bit to simulate corruption.
    file.write_bytes(data)
    with pytest.raises(PythonException, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(make_documents([]), str(tmp_path), VOCABULARY_FILE, end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_job_matches_reference_tokenizer(spark, tiny_sample):
    expected, start = [], 0
    for row in query(
        tiny_sample, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist():
        ids = reference_token_ids(row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert values(jobs.export_token_ids(spark, tiny_sample)) == expected
