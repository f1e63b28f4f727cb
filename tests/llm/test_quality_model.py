import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import jobs
from tallymill.llm.boosting import BoostingConfig, fit_trees
from tallymill.llm.logistic import sigmoid
from tallymill.llm.quality_model import (
    STATISTICS,
    drop_low_quality,
    score_quality,
    text_statistics,
    train_quality_model,
)
from tests.llm.samples import make_documents, make_edge_case_rows, prose
from tests.support import make_df, sort_rows, query, values


def make_labels(rows):
    return make_df("doc_id bigint, quality int", rows)


def test_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(4_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.4)
    model = fit_trees(features[:3_000], labels[:3_000], BoostingConfig(trees=40))
    assert np.mean((model.predict(features[3_000:]) > 0.5) == labels[3_000:]) > 0.97

    def traverse(tree, row, node=0):
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        return traverse(
            tree,
            row,
            2 * node
            + (
                2
                if row[model.features[tree, node]] > model.thresholds[tree, node]
                else 1
            ),
        )

    expected_logits = [
        model.bias + sum(traverse(tree, row) for tree in range(40))
        for row in features[:50]
    ]
    assert model.predict(features[:50]) == pytest.approx(
        sigmoid(np.array(expected_logits))
    )


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = (
        dict(zip(STATISTICS, row, strict=True))
        for row in text_statistics(pa.array(["Ab ab ab\n#1!", ""]))
    )
    expected = {
        "bytes_per_word": 3,
        "stutter_share": 2 / 4,
        "repeated_2_word_share": 1 / 4,
        "lower_case_share": 5 / 12,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(
        expected
    ) and not any(empty_stats.values())


def test_handles_edge_case_rows_and_dirty_labels():
    good_rows, bad_rows = [(n, prose(n, 60)) for n in range(60)], [
        (n, prose(n, 60).replace(" ", "### ")) for n in range(60, 120)
    ]
    docs = make_documents([*good_rows, *bad_rows, *make_edge_case_rows()])
    label_rows = [
        *((n, int(n < 60)) for n in range(10, 110)),
        (70, 1),
        (20, 1),
        (21, None),
        (None, 0),
        (777, 0),
        (9_000, 0),
    ]
    model = train_quality_model(docs, make_labels(label_rows), max_rows=80)
    scored = values(score_quality(docs, model))
    assert len(scored) == docs.count() and all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, score, predicted in scored
    )
    assert [(n, predicted) for n, _, predicted in scored if n in range(120)] == [
        (n, int(n < 60)) for n in range(120)
    ]
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and values(
        filtered_df, "doc_id"
    ) == sort_rows((n,) for n, _, predicted in scored if predicted)
    retrained_model = train_quality_model(
        docs.repartition(5), make_labels(label_rows[::-1]), max_rows=80
    )
    assert np.array_equal(retrained_model.leaves, model.leaves)


def test_model_without_labels_predicts_prior():
    model = train_quality_model(make_documents([]), make_labels([]))
    assert values(score_quality(make_documents([(1, "text"), (2, None)]), model)) == [
        (n, pytest.approx(0.9), 1) for n in (1, 2)
    ]
    assert score_quality(make_documents([]), model).collect() == []


def test_job_is_accurate_on_held_out_labels(spark, sample):
    labels = dict(
        zip(*query(sample, "SELECT doc_id, quality FROM labels").to_pydict().values())
    )
    scored = jobs.quality_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert (
        np.mean(
            [
                row.predicted == labels[row.doc_id]
                for row in scored
                if row.held_out and row.doc_id in labels
            ]
        )
        >= 0.95
    )
