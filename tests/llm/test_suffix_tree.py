import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallymill.llm import batches, bloom, corpus, jobs, suffix_tree
from tallymill.llm.suffix_tree import TreeConfig, score_texts, train_language_model
from tests.llm.samples import make_documents, make_edge_case_rows, words_of
from tests.support import sort_rows, query, get_shuffle_write_bytes, values

END_TOKEN = " "


def extract_contexts(text, depth):
    tokens = [END_TOKEN] * depth + words_of(text) + [END_TOKEN]
    return [
        (tuple(tokens[i - depth : i]), tokens[i]) for i in range(depth, len(tokens))
    ]


def reference_scores(train_texts, rows, growth):
    """Return the retained contexts and document scores from a dictionary-based reference model."""
    token_counts = defaultdict(Counter)
    for history, token in (
        event for text in train_texts for event in extract_contexts(text, growth.depth)
    ):
        for start in range(growth.depth + 1):
            token_counts[history[start:]][token] += 1
    total = cache(lambda context: token_counts[context].total())

    def diverges_from_parent(context):
        if total(context) < growth.min_count:
            return False
        cells = [
            (count, token_counts[context[1:]][token])
            for token, count in token_counts[context].items()
            if count >= 5
        ]
        remainder = (
            total(context) - sum(count for count, _ in cells),
            total(context[1:]) - sum(parent_count for _, parent_count in cells),
        )
        probabilities = [
            (count / total(context), parent_count / total(context[1:]))
            for count, parent_count in [*cells, remainder]
            if count
        ]
        kl_divergence = sum(p * math.log(p / q) for p, q in probabilities)
        critical_value = len(cells) + growth.significance * math.sqrt(2 * len(cells))
        return (
            kl_divergence >= growth.min_divergence
            and 2 * total(context) * kl_divergence >= critical_value
        )

    retained = {
        context[start:]
        for context in list(token_counts)
        if context and diverges_from_parent(context)
        for start in range(len(context))
    }

    def get_probability(context, token):
        if not context:
            return (token_counts[()][token] + 0.1) / (
                total(()) + 0.1 * (len(token_counts[()]) + 1)
            )
        if context not in retained:
            return get_probability(context[1:], token)
        return (
            max(token_counts[context][token] - 1, 0)
            + len(token_counts[context]) * get_probability(context[1:], token)
        ) / total(context)

    def score_document(doc_id, text):
        events = extract_contexts(text, growth.depth)
        base_score = sum(math.log10(get_probability((), token)) for _, token in events)
        n_known = sum(token in token_counts[()] for _, token in events)
        return (
            doc_id,
            len(events),
            n_known,
            base_score,
            sum(math.log10(get_probability(*event)) for event in events),
        )

    return retained, sort_rows(score_document(*row) for row in rows)


def make_markov_text(seed):
    """Generate random tokens where "x c" is always followed by "p" and "y c" by "q"."""
    rng = random.Random(seed)
    return " ".join(
        rng.choice(["x c p", "Y c q", *"defghij", f"rare{rng.randrange(900)}"])
        for _ in range(40)
    )


def assert_close(actual, expected):
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9, abs=1e-9
        )


@pytest.mark.parametrize("chunk_bytes", [3_000, 6 << 20])
def test_scores_match_reference_for_any_chunk_size(chunk_bytes):
    rows = [
        *((seed, make_markov_text(seed)) for seed in range(200)),
        *make_edge_case_rows(),
    ]
    train_rows = rows[20:]
    growth = TreeConfig(chunk_bytes=chunk_bytes)
    model = train_language_model(make_documents(train_rows), growth)
    contexts, expected = reference_scores(
        [text for _, text in train_rows], rows, growth
    )
    assert (
        {("x", "c"), ("y", "c")} <= contexts
        and ("d", "e") not in contexts
        and model.states.count() == len(contexts) + 1
    )
    assert_close(values(score_texts(make_documents(rows), model)), expected)


@pytest.mark.parametrize("filter_words", [bloom.MAX_WORDS, 1])
def test_tree_retains_low_frequency_contexts_even_with_saturated_bloom_filters(
    monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "MAX_WORDS", filter_words)
    long_text = " ".join(f"w{i}" for i in range(12_000))
    rows = list(enumerate([*[long_text] * 10, *["one time short"] * 9]))
    model = train_language_model(make_documents(rows))
    contexts, expected = reference_scores(
        [text for _, text in rows], rows, TreeConfig()
    )
    assert_close(values(score_texts(make_documents(rows), model)), expected)
    assert (
        ("w7",) in contexts
        and ("time",) not in contexts
        and model.states.count() == len(contexts) + 1 > 12_000
    )


def test_training_and_scoring_limit_shuffle_bytes_per_token(spark):
    rng = random.Random(5)
    vocabulary = [f"w{rank}" for rank in range(2_000)]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=1_000))) for doc_id in range(400)
    ]
    docs = make_documents(rows)
    baseline_bytes = get_shuffle_write_bytes(spark)
    scored_df = score_texts(docs, train_language_model(docs))
    n_tokens = sum(row.n_tokens for row in scored_df.collect())
    assert n_tokens == 400 * 1_001
    assert 0 < get_shuffle_write_bytes(spark) - baseline_bytes < 32 * n_tokens


def test_each_partition_contains_at_most_one_shard(monkeypatch):
    recorded_calls = []
    original_map_batches = batches.map_batches

    def spy_map_batches(df, *args):
        recorded_calls.append(set(df.select(F.spark_partition_id(), "shard").collect()))
        return original_map_batches(df, *args)

    monkeypatch.setattr(batches, "map_batches", spy_map_batches)
    docs = make_documents((seed, make_markov_text(seed)) for seed in range(200))
    assert score_texts(docs, train_language_model(docs)).count() == 200
    assert len(recorded_calls) == 3
    for assignments in recorded_calls:
        partitions, shards = map(set, zip(*assignments))
        assert len(partitions) == len(shards) == len(assignments) > 1


@pytest.mark.parametrize(
    "growth", [TreeConfig(chunk_bytes=3_000), TreeConfig(1), TreeConfig(4, min_count=3)]
)
def test_scores_are_independent_of_frequent_word_selection_and_merge_threshold(
    monkeypatch, growth
):
    monkeypatch.setattr(suffix_tree, "_SHORT_WORDS", 4)
    monkeypatch.setattr(suffix_tree, "_LAYOUT_SAMPLE_BYTES", 2_000)
    monkeypatch.setattr(suffix_tree, "_UNMERGED_EVENTS", 50)
    rows = [
        *((seed, make_markov_text(seed)) for seed in range(200)),
        *make_edge_case_rows(),
    ]
    model = train_language_model(make_documents(rows[20:]), growth)
    contexts, expected = reference_scores([text for _, text in rows[20:]], rows, growth)
    assert (
        model.states.count()
        == model.counts.select("state").distinct().count()
        == len(contexts) + 1
    )
    assert_close(values(score_texts(make_documents(rows), model)), expected)


def test_heavily_duplicated_rows_are_scored_once(as_if_large, stored_by):
    materialized = stored_by(corpus)
    train_rows = [(seed, make_markov_text(seed)) for seed in range(30)]
    rows = [
        *train_rows,
        *[train_rows[0]] * 500,
        *[(None, None)] * 500,
        (0, "another text"),
    ]
    scored_df = score_texts(
        make_documents(rows), train_language_model(make_documents(train_rows))
    )
    assert_close(
        values(scored_df),
        reference_scores([text for _, text in train_rows], rows, TreeConfig())[1],
    )
    assert materialized["distinct-results"].count() == 32


def test_handles_empty_training_data_and_empty_input():
    model = train_language_model(make_documents([]))
    assert values(
        score_texts(make_documents([(1, "some words"), (2, None)]), model)
    ) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert score_texts(make_documents([]), model).collect() == []


def test_job_outperforms_unigram_baseline_on_held_out_texts(spark, sample):
    rows = [
        tuple(row.values())
        for row in query(sample, "SELECT doc_id, text FROM documents").to_pylist()
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scored = sorted(jobs.language_model_scores(spark, sample).collect())
    assert_close(
        [(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in scored],
        reference_scores(train_texts, rows, TreeConfig())[1],
    )
    assert {row.doc_id for row in scored if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored} == {
        sum(row.n_tokens for row in scored if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0
