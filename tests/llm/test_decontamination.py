import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import decontamination, jobs
from tallymill.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    flag_contamination,
)
from tallymill.llm.tiling import greedy_tiles
from tests.llm.samples import make_documents, make_edge_case_rows, prose
from tests.support import make_df, sort_rows, query, values

BENCHMARK_WORDS = [f"item{number}" for number in range(30)]


def make_benchmark(rows):
    return make_df("item_id bigint, text string", rows)


def brute_force_tiles(item, text, min_match):
    """Compute greedy string tiling by checking every pair of start offsets."""
    item, text, tiles = list(item), list(text), []

    def get_match_length(i, t):
        return next(
            k
            for k, pair in enumerate(zip([*item[i:], None], [*text[t:], None]))
            if None in pair or pair[0] != pair[1]
        )

    while True:
        neg_length, i, t = min(
            (
                (-get_match_length(i, t), i, t)
                for i in range(len(item))
                for t in range(len(text))
            ),
            default=(0, 0, 0),
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, t, -neg_length))
        item[i : i - neg_length] = text[t : t - neg_length] = [None] * -neg_length


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.sampled_from([0, 0, 1, 2, None]), max_size=50),
    st.integers(1, 5),
)
def test_rolling_hash_tiling_matches_brute_force(item, text, min_match):
    text = [*text[:9], *item[3:25], *text[9:]]
    assert greedy_tiles(item, text, min_match) == brute_force_tiles(
        item, text, min_match
    )


def test_flags_reordered_and_reformatted_items_but_not_fragments():
    passages = {
        1: BENCHMARK_WORDS,
        2: [
            *BENCHMARK_WORDS[20:],
            "and",
            "so",
            *BENCHMARK_WORDS[10:20],
            "then",
            *BENCHMARK_WORDS[:10],
        ],
        3: [f"“{word.upper()}”," for word in BENCHMARK_WORDS],
        4: BENCHMARK_WORDS[:18],
        5: BENCHMARK_WORDS[:17],
        6: BENCHMARK_WORDS[:10] * 5,
        7: BENCHMARK_WORDS[::-1],
    }
    docs_df = make_documents(
        (doc_id, " ".join(["before", *words, prose(doc_id, 50)]))
        for doc_id, words in passages.items()
    )
    actual = (
        flag_contamination(docs_df, make_benchmark([(70, " ".join(BENCHMARK_WORDS))]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.coverage for row in actual] == [1, 1, 1, 0.6, 0, 0, 0]
    assert [(row.contaminated, row.item_id) for row in actual] == [(True, 70)] * 4 + [
        (False, None)
    ] * 3
    assert actual[1].tiles == [(0, 24, 10), (10, 13, 10), (20, 1, 10)]


def test_flags_long_quotations_regardless_of_item_length():
    short_item = [f"short{n}" for n in range(59)]
    long_item = [f"long{n}" for n in range(500)]
    quotations = [
        short_item[:35],
        long_item[100:390],
        long_item[:32],
        [*long_item[400:416], "and", *long_item[:16]],
        long_item[:31],
    ]
    docs_df = make_documents(enumerate(map(" ".join, quotations)))
    benchmark_df = make_benchmark(enumerate(map(" ".join, [short_item, long_item])))
    expected = [
        (0, 0, 35 / 59),
        (1, 1, 0.58),
        (2, 1, 0.064),
        (3, 1, 0.064),
        (4, None, 0),
    ]
    assert (
        values(
            flag_contamination(docs_df, benchmark_df), "doc_id", "item_id", "coverage"
        )
        == expected
    )


def test_frequent_phrases_cause_no_missed_matches(as_if_large):
    rng = random.Random(0)
    phrases = [
        [f"p{phrase}w{word}" for word in range(rng.randint(3, 7))]
        for phrase in range(14)
    ]

    def generate_words(num_phrases):
        return [
            word
            for phrase in [phrases[0], *rng.choices(phrases, k=num_phrases)]
            for word in phrase
        ]

    items = [
        list(item)
        for item in dict.fromkeys(tuple(generate_words(3)) for _ in range(30))
    ]
    texts = [generate_words(4) for _ in range(150)]
    expected = []
    for doc_id, words in enumerate(texts):
        covered_counts = [
            sum(
                tile.length
                for tile in greedy_tiles(
                    list(map(hash, item)), list(map(hash, words)), 4
                )
            )
            for item in items
        ]
        matches = [
            (-count / len(item), n)
            for n, (count, item) in enumerate(zip(covered_counts, items))
            if 5 * count >= 4 * len(item)
        ]
        expected.append((doc_id, len(matches), min(matches)[1] if matches else None))
    result_df = flag_contamination(
        make_documents(enumerate(map(" ".join, texts))),
        make_benchmark(enumerate(map(" ".join, items))),
        ContaminationConfig(4, 0.8),
    )
    assert (
        values(result_df, "doc_id", "n_items", "item_id") == expected
        and 0 < sum(row[1] > 0 for row in expected) < 150
    )


def test_shared_passage_is_tiled_once_with_per_document_offsets(as_if_large, stored_by):
    materialized = stored_by(decontamination)
    rows = [
        (
            n,
            " ".join(
                [
                    *[f"lead{n}"] * (n % 7),
                    *BENCHMARK_WORDS[:12],
                    f"aside{n}",
                    *BENCHMARK_WORDS[12:],
                ]
            ),
        )
        for n in range(300)
    ]
    result_df = flag_contamination(
        make_documents([*rows, (300, "clean")]),
        make_benchmark([(70, " ".join(BENCHMARK_WORDS))]),
    )
    expected = [(n, [(0, n % 7, 12), (12, n % 7 + 13, 18)]) for n in range(300)]
    assert values(result_df, "doc_id", "tiles") == [*expected, (300, None)]
    # The seed filter has occasional false positives, which produce extra passages.
    assert materialized["passages"].count() < 10


def test_handles_edge_case_documents_and_benchmark_items():
    item_text = " ".join(BENCHMARK_WORDS)
    clean_rows = make_edge_case_rows()
    contaminated_rows = [
        (8_001, item_text),
        (None, item_text),
        (1, item_text),
        (1, item_text),
        (2, f"{prose(9, 20_000)} {item_text}"),
    ]
    benchmark_df = make_benchmark(
        [
            (5, item_text),
            (5, item_text),
            (4, item_text.upper()),
            (None, item_text),
            (1, None),
            (2, ""),
            (3, "Two words"),
        ]
    )
    docs_df = make_documents([*clean_rows, *contaminated_rows])
    expected = [
        *((doc_id, 0, None) for doc_id, _ in clean_rows),
        *((doc_id, 1, 4) for doc_id, _ in contaminated_rows),
    ]
    assert values(
        flag_contamination(docs_df, benchmark_df), "doc_id", "n_items", "item_id"
    ) == sort_rows(expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and values(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean_rows)


def test_empty_tables():
    assert (
        flag_contamination(
            make_documents([]), make_benchmark([(1, " ".join(BENCHMARK_WORDS))])
        ).collect()
        == []
    )
    assert values(
        flag_contamination(make_documents([(1, "a b c d e")]), make_benchmark([])),
        "contaminated",
    ) == [(False,)]
    with pytest.raises(ValueError):
        ContaminationConfig(min_coverage=0)


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark, sample):
    def load_normalized_texts(table):
        return [
            (row[0], " ".join(re.findall(r"\w+", row[1].lower())))
            for row in zip(*query(sample, f"FROM {table}").to_pydict().values())
        ]

    items = load_normalized_texts("benchmark")
    expected = sorted(
        (doc_id, any(item in text for _, item in items))
        for doc_id, text in load_normalized_texts("documents")
    )
    assert (
        values(jobs.benchmark_contamination(spark, sample), "doc_id", "contaminated")
        == expected
    )
