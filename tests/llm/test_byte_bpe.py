import hashlib

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tallymill.llm import jobs
from tallymill.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_ids,
    encode_texts,
    stitch_chunks,
)
from tallymill.llm.byte_merges import Merges
from tests.llm.samples import make_documents, make_edge_case_rows
from tests.support import make_df, sort_rows, query, values

TEXTS = st.lists(
    st.sampled_from([*"'lrev \n1é.🙂", "'ll", "   ", "word" * 4]) | st.text(),
    min_size=1,
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_byte_vocabulary()


def make_tiktoken_encoding(merges):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=merges.ranks, special_tokens={}
    )


@settings(deadline=None, database=None, max_examples=1_000)
@given(TEXTS, st.integers(1, 12), st.integers(0, 8))
def test_stitched_chunks_match_full_text_pretokenization(
    vocabulary, text, chunk_size, overlap
):
    chunk_splits = [
        (offset, vocabulary.piece_sizes(text[offset : offset + chunk_size + overlap]))
        for offset in range(0, len(text), chunk_size)
    ]
    assert (
        stitch_chunks(text, chunk_splits, vocabulary).tolist()
        == vocabulary.piece_sizes(text).tolist()
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=20)),
)
def test_short_and_long_piece_merges_match_tiktoken_for_any_ranks(tokens, short_pieces):
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    merges = Merges({token: rank for rank, token in enumerate(ranked_tokens)})
    pieces = [*short_pieces, *(9 * s for s in short_pieces)]
    assert merges.encode(
        pa.array(pieces, pa.large_binary())
    ).to_pylist() == make_tiktoken_encoding(merges).encode_ordinary_batch(pieces)


@pytest.mark.parametrize("chunking", [{}, {"chunk_chars": 23, "overlap": 9}])
def test_edge_case_rows_match_tiktoken_and_round_trip(vocabulary, chunking):
    rows = [*make_edge_case_rows(), (1, "a࢏'s b\U00011de0 1")]
    encoder = make_tiktoken_encoding(vocabulary.merges)
    round_trip_df = decode_ids(
        encode_texts(make_documents(rows), vocabulary, **chunking), vocabulary
    )
    expected = [
        (doc_id, encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert values(round_trip_df) == sort_rows(expected)


def test_decode_preserves_raw_bytes_and_rejects_unknown_ids(vocabulary):
    def decode_rows(*rows):
        return values(
            decode_ids(make_df("doc_id bigint, ids array<bigint>", rows), vocabulary),
            "doc_id",
            "decoded",
        )

    assert decode_rows((1, [vocabulary.merges.ranks[b"\xc3"]]), (2, None), (3, [])) == [
        (1, b"\xc3"),
        (2, None),
        (3, b""),
    ]
    for ids in ([-1], [10**6], [None]):
        with pytest.raises(PythonException, match="not in the vocabulary"):
            decode_rows((1, ids))


def test_empty_input_returns_no_rows(vocabulary):
    assert (
        decode_ids(encode_texts(make_documents([]), vocabulary), vocabulary).collect()
        == []
    )


def test_job_output_matches_tiktoken(spark, sample, vocabulary):
    expected = []
    encoder = make_tiktoken_encoding(vocabulary.merges)
    for row in query(
        sample, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist():
        ids = encoder.encode_ordinary(row["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), row["text"])
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert values(jobs.byte_bpe_round_trip(spark, sample)) == expected
