import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import chosen_path, jobs, near_duplicates
from tallymill.llm.chosen_path import (
    LEVELS_PER_PASS,
    MAX_PASSES,
    Forest,
    candidate_links,
    signature,
)
from tallymill.llm.links import find_components
from tallymill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tallymill.llm.overlap_bound import find_isolated_docs
from tests.llm.samples import make_documents, make_edge_case_rows, prose, words_of
from tests.support import make_df, sort_rows, query, values


def brute_force_pairs(rows, percent):
    """Compute the expected groups from the exact Jaccard similarity of all pairs that share a shingle."""
    shingle_sets = {}
    inverted_index = defaultdict(list)
    for doc_id, text in sorted(rows):
        words = words_of(text)
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if (
            100 * overlap
            >= percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and components[a] is not components[b]
        ):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def find_prunable_members(members, percent):
    """Return the IDs whose Jaccard upper bound is below the threshold for every member of their neighbourhood."""
    prunable_ids = set()
    for neighbourhood in {member[0] for member in members}:
        words_by_doc = {
            doc_id: words_of(text)
            for doc_neighbourhood, doc_id, text in members
            if doc_neighbourhood == neighbourhood
        }
        shingle_sets = {
            doc_id: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
            for doc_id, words in words_by_doc.items()
        }
        doc_frequency = Counter(
            shingle for shingles in shingle_sets.values() for shingle in shingles
        )
        shared_counts = {
            doc_id: sum(doc_frequency[shingle] > 1 for shingle in shingles)
            for doc_id, shingles in shingle_sets.items()
        }
        for a in shingle_sets:
            if all(
                (100 + percent) * min(shared_counts[a], shared_counts[b])
                < percent * (len(shingle_sets[a]) + len(shingle_sets[b]))
                for b in shingle_sets
            ):
                prunable_ids.add(a)
    return prunable_ids


def mutate_text(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_numbered_text(start, stop, prefix):
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


def make_similar_signatures(first_id, count, changes, seed):
    """Generate signatures for sets that each replace ``changes`` shingles in a shared base set of 100."""
    base_shingles = np.random.default_rng(seed).integers(
        2**63, size=100, dtype=np.uint64
    )
    rng = np.random.default_rng([seed, first_id, 1])
    replacements = rng.integers(2**63, size=(count, changes), dtype=np.uint64)
    return [
        (
            first_id + n,
            signature(
                np.concatenate(
                    [rng.permutation(base_shingles)[changes:], replacements[n]]
                )
            ),
        )
        for n in range(count)
    ]


def capture_inputs(monkeypatch, function_name):
    """Capture the DataFrames that ``chosen_path`` passes to the named Python UDF helper."""
    input_dfs = []
    original_fn = getattr(chosen_path, function_name)

    def record_input(df, *args):
        input_dfs.append(df)
        return original_fn(df, *args)

    monkeypatch.setattr(chosen_path, function_name, record_input)
    return input_dfs


def test_groups_match_brute_force_on_skewed_data(as_if_large):
    base_text = prose(0, 120)
    texts = [
        *(mutate_text(base_text, seed, 1 + seed % 4) for seed in range(260)),
        *[base_text.replace("an", "AN")] * 60,
        *(make_numbered_text(5 * step, 100 + 5 * step, "chain") for step in range(25)),
        *(
            f"{make_numbered_text(0, 60, 'shared')} {prose(seed, 45)}"
            for seed in range(100, 160)
        ),
        *(
            make_numbered_text(0, 104, "at"),
            make_numbered_text(0, 89, "at"),
            make_numbered_text(0, 104, "under"),
            make_numbered_text(0, 88, "under"),
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    small_block_config = SimilarityConfig(0.85, leaf_size=8, block_docs=40)
    assert values(
        near_duplicate_groups(make_documents(rows), small_block_config)
    ) == brute_force_pairs(rows, 85)


def test_templated_pages_just_below_threshold_skip_pairwise_comparison(stored_by):
    materialized = stored_by(near_duplicates)
    template = make_numbered_text(0, 104, "template")
    rows = [
        (page, f"{template} {make_numbered_text(0, 10, f'page{page}-')}")
        for page in range(200)
    ]
    rows += [(1_000 + page, f"{text} again") for page, text in rows[:8]]
    actual = values(
        near_duplicate_groups(
            make_documents(rows), SimilarityConfig(0.85, block_docs=20)
        )
    )
    assert (
        actual == brute_force_pairs(rows, 85)
        and sum(is_representative for *_, is_representative in actual) == 200
    )
    assert (
        materialized["strays"].count() > 190
        and materialized["contenders"].count() <= 16
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_isolated_docs_have_no_near_duplicates(percent):
    rng, members = random.Random(percent), []
    for doc_id in range(400):
        num_shared, num_unique = rng.randint(60, 104), rng.randint(0, 16)
        members.append(
            (
                doc_id % 40,
                doc_id,
                f"{make_numbered_text(0, num_shared, f'site{doc_id % 40}-')} {make_numbered_text(0, num_unique, f'own{doc_id}-')}",
            )
        )
    for first_id, num_shared in (500, percent), (600, percent - 1):
        members += [
            (
                first_id,
                first_id + n,
                make_numbered_text(0, size + 4, f"edge{first_id}-"),
            )
            for n, size in enumerate((100, num_shared))
        ]
    groups = brute_force_pairs([member[1:] for member in members], percent)
    rows = [
        (*member, size) for member, (_, size, _, _) in zip(members, groups, strict=True)
    ]
    members_df = make_df(
        "neighbourhood bigint, doc_id bigint, text string, n_shingles bigint", rows
    ).repartition(3)
    isolated_ids = {
        doc_id
        for (doc_id,) in values(
            find_isolated_docs(members_df, Fraction(percent, 100), 5)
        )
    }
    group_sizes = Counter(component for _, _, component, _ in groups)
    singleton_ids = {
        doc_id for doc_id, _, component, _ in groups if group_sizes[component] == 1
    }
    assert isolated_ids == find_prunable_members(members, percent)
    assert {600} <= isolated_ids <= singleton_ids and not singleton_ids & {500, 501}


def test_handles_edge_case_rows():
    rows = [
        *make_edge_case_rows(),
        (1, "WORD"),
        (2, "two\twords"),
        (3, ""),
        (4, "la la la la la"),
        (5, mutate_text(prose(1, 20_000), 0, 9)),
    ]
    actual = {
        row[0]: row[1:] for row in values(near_duplicate_groups(make_documents(rows)))
    }
    assert actual.pop(8_001) in [(36, 8_001, True), (26, 8_001, True)]
    valid_rows = {row for row in rows if row[0] not in (None, 8_001)}
    assert [(doc_id, *rest) for doc_id, rest in actual.items()] == brute_force_pairs(
        valid_rows, 80
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group():
    text = prose(0, 200)
    docs_df = make_documents(
        [
            (3, text),
            (3, text),
            (4, mutate_text(text, 0, 1)),
            (5, None),
            (6, None),
            (None, text),
            (None, text),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "version") == sort_rows(
        (doc_id, "extra") for doc_id in (None, None, 3, 5, 6)
    )


def test_heavily_duplicated_row_is_compared_once(stored_by):
    materialized = stored_by(near_duplicates)
    text = prose(0, 200)
    groups_df = near_duplicate_groups(
        make_documents([*[(3, text)] * 2_000, (4, mutate_text(text, 0, 1))])
    )
    assert (
        values(groups_df, "doc_id", "component_id") == [(3, 3), (4, 3)]
        and materialized["candidates"].count() == 2
    )


def test_empty_input_returns_no_rows():
    assert near_duplicate_groups(make_documents([])).collect() == []


def test_job_output_matches_brute_force(spark, sample):
    rows = [
        tuple(row.values())
        for row in query(sample, "SELECT doc_id, text FROM documents").to_pylist()
    ]
    assert values(jobs.near_duplicate_groups(spark, sample)) == brute_force_pairs(
        rows, 85
    )


@pytest.mark.parametrize("trees", [1, 3])
def test_recall_at_threshold_matches_prediction(trees):
    shingles = np.random.default_rng(0).integers(
        2**63, size=(1_500, 100), dtype=np.uint64
    )
    rows = [
        (2 * n + side, signature(pair[10 * side :][:90]))
        for n, pair in enumerate(shingles)
        for side in (0, 1)
    ]
    forest = Forest(0.8, trees, min_agreement=80, leaf_size=10)
    links_df = candidate_links(
        make_df("doc_id bigint, signature binary", rows), forest
    ).distinct()
    true_positives = links_df.filter(F.col("doc_id") == F.col("other_id") + 1).count()
    assert true_positives / len(shingles) == pytest.approx(
        forest.recall(0.8, LEVELS_PER_PASS), abs=0.07
    )


def test_dense_cluster_is_not_reprocessed_for_each_tree(monkeypatch):
    traversal_inputs = capture_inputs(monkeypatch, "map_batches")
    comparison_inputs = capture_inputs(monkeypatch, "map_groups")
    signatures_df = make_df(
        "doc_id bigint, signature binary",
        make_similar_signatures(0, 1_000, changes=4, seed=0),
    )
    links_df = candidate_links(signatures_df, Forest.for_recall(0.8, 0.99, 50))
    assert values(find_components(links_df)) == [
        (doc_id, 0) for doc_id in range(1, 1_000)
    ]
    assert sum(df.count() for df in comparison_inputs) == 0
    assert (
        len(traversal_inputs) > 1
        and max(df.count() for df in traversal_inputs) == 1_000
    )
    assert links_df.count() == 999


def test_pruning_leaves_within_dense_cluster_loses_no_candidates(
    monkeypatch, as_if_large
):
    dense_clusters = [
        *make_similar_signatures(1_000, 300, changes=3, seed=0),
        *make_similar_signatures(2_000, 300, changes=3, seed=1),
    ]
    borderline_docs = make_similar_signatures(0, 100, changes=18, seed=0)
    small_cluster = make_similar_signatures(3_000, 5, changes=2, seed=2)
    signatures_df = make_df(
        "doc_id bigint, signature binary",
        [*dense_clusters, *borderline_docs, *small_cluster],
    )
    forest = Forest(0.8, 3, min_agreement=82, leaf_size=40)
    comparison_inputs = capture_inputs(monkeypatch, "map_groups")
    components = values(find_components(candidate_links(signatures_df, forest)))
    monkeypatch.setattr(chosen_path, "_unsettled", lambda leaves_df, _: leaves_df)
    assert components == values(find_components(candidate_links(signatures_df, forest)))
    assert comparison_inputs[0].count() < comparison_inputs[1].count()
    monkeypatch.setattr(
        chosen_path, "_unsettled", lambda leaves_df, _: leaves_df.limit(0)
    )
    leaf_linked_ids = (
        dict(components).keys()
        - dict(values(candidate_links(signatures_df, forest))).keys()
    )
    assert len(
        leaf_linked_ids & dict(borderline_docs).keys()
    ) > 1 and leaf_linked_ids >= set(range(3_001, 3_005))


def test_higher_recall_requires_more_trees():
    baseline_forest, high_recall_forest = (
        Forest.for_recall(0.8, recall, 250) for recall in (0.99, 0.9999)
    )
    assert (
        baseline_forest.trees < high_recall_forest.trees
        and high_recall_forest.recall(0.8, LEVELS_PER_PASS * MAX_PASSES) >= 0.9999
    )
    assert Forest.for_recall(1.0, 0.99, 250).trees == 1
    with pytest.raises(ValueError):
        Forest.for_recall(0.8, 1.0, 250)
