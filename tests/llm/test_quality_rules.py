import random
import re
from collections import Counter

import numpy as np
import pytest

from tallymill.llm import jobs, quantile_sketch
from tallymill.llm.quality_rules import apply_quality_rules, text_counts
from tests.llm.samples import make_documents, make_edge_case_rows, prose
from tests.support import make_df, sort_rows, get_physical_plan, query, values

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def test_counts_match_reference_on_edge_cases():
    rng = random.Random(0)
    fragments = ["a b c d ", "e f g h\n", "A ", "#$ ", "\n", " \n", "🙂\t", "\r\n"]
    ngram = "r s t u v w x y z "
    filler = [f"w{n} " for n in range(42)]
    boundary_texts = [
        ngram + "".join(filler) + ngram,
        ngram + "".join(filler[1:]) + ngram,
        "a " * 8,
        "a " * 9,
    ]
    rows = [
        *enumerate(
            [
                *boundary_texts,
                *("".join(rng.choices(fragments, k=n % 40)) for n in range(300)),
            ]
        ),
        *make_edge_case_rows(),
    ]
    results = (
        apply_quality_rules(make_documents(rows))
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert sort_rows(row[:-1] for row in results) == sort_rows(
        reference_counts(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_outlier_thresholds_are_computed_per_peer_group(either_size):
    def make_markup(seed):
        return prose(seed, 60).replace(" ", " <> ")

    rows = [
        *((n, prose(n, 60), "en", "news") for n in range(100, 500)),
        *((n, make_markup(n), "en", "forum") for n in range(500, 540)),
        *((n, make_markup(n), None, None) for n in range(600, 640)),
        *[
            (1, make_markup(1), "en", "news"),
            (2, make_markup(2), "en", "tiny"),
            (3, make_markup(3), None, "tiny"),
            (4, make_markup(4), "xx", "tiny"),
        ],
    ]
    dropped = (
        apply_quality_rules(make_documents(rows), min_peers=30)
        .filter("NOT kept")
        .collect()
    )
    assert sorted(row.doc_id for row in dropped) == [1, 2, 4] and all(
        "symbols" in row.out_of_range for row in dropped
    )


def test_quantile_sketches_merge_exactly_and_have_bounded_error():
    numbers = np.concatenate(
        [np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 1_700)]
    )
    df = make_df(
        "key int, half int, value double",
        [(1, n % 2, value) for n, value in enumerate([*numbers, None])],
    )
    full_sketch, partial_sketches = (
        quantile_sketch.build_sketches(df, keys, "value")
        for keys in (["key"], ["key", "half"])
    )
    assert values(quantile_sketch.merge_sketches(partial_sketches, ["key"])) == values(
        full_sketch
    )
    probabilities = {"tenth": 0.1, "median": 0.5, "top": 1.0}
    [(_, count, *estimates)] = values(
        quantile_sketch.quantiles(partial_sketches, ["key"], probabilities)
    )
    exact = np.quantile(numbers, list(probabilities.values()), method="inverted_cdf")
    assert count == 2_000 and estimates == pytest.approx(
        exact, rel=quantile_sketch.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs():
    assert apply_quality_rules(make_documents([])).collect() == []
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(text_counts(make_documents([(1, "a")]))),
    )


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, sample):
    rows = query(
        sample,
        "SELECT doc_id, text, quality FROM documents LEFT JOIN labels USING (doc_id) ORDER BY 1",
    ).to_pylist()
    results = sorted(
        jobs.quality_verdicts(spark, sample).select(*BASE_COLUMNS, "kept").collect()
    )
    assert [row[:-1] for row in results] == [
        reference_counts(row["doc_id"], row["text"]) for row in rows
    ]
    confusion_matrix = Counter(
        (row["quality"], result.kept)
        for row, result in zip(rows, results)
        if not result.base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
