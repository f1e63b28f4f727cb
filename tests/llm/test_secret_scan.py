"""All credentials in these tests are fake."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import char_cnn, jobs
from tallymill.llm.char_cnn import Candidate
from tallymill.llm.secret_examples import generate_synthetic_findings
from tallymill.llm.secret_scan import (
    find_secrets,
    mask_secrets,
    rule_labelled_findings,
    train_secret_model,
)
from tests.llm.samples import make_documents, make_edge_case_rows, prose
from tests.support import sort_rows, query, values

HEX = "0a1b2c3d" * 4
KEY = "Zq8vT3xLm0PwR7kYb2NcJ5hGd9Fs4AeU"


@pytest.fixture(scope="module")
def model(spark):
    return train_secret_model(generate_synthetic_findings(spark))


def reference_spans(text):
    """Return regex match spans, applying each rule's minimum length after matching."""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_length in rules
        for m in re.finditer(pattern, text or "")
        if len(m[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_rule_based_spans_match_reference_on_edge_cases(model):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "toKen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "🙂",
        "AKIA",
        "B7" * 6,
        HEX,
        HEX[1:],
        "short",
        "x",
    ]
    rows = [
        *((n, "".join(rng.choices(fragments, k=25))) for n in range(400)),
        *make_edge_case_rows(),
    ]
    results = find_secrets(make_documents(rows), model).collect()
    rule_spans = sort_rows(
        (row.doc_id, [span[:3] for span in row.secrets if span.kind != "learned"])
        for row in results
    )
    assert rule_spans == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_model_detects_secrets_missed_by_rules_without_false_positives(model):
    secrets = [
        f"Authorization: Bearer {KEY}",
        f"use ghp_{KEY} to log in",
        "pwd = 'k3J9xQ2mZ7pL'",
        f"key: {KEY * 30}",
    ]
    non_secrets = [
        "request 123e4567-e89b-42d3-a456-426614174000 failed",
        "call getElementsByClassName here",
        "see /usr/lib/python3.11/site-packages/index.html",
        "order 9807915762804490 was sent",
        prose(0, 2_000),
    ]
    results = (
        find_secrets(make_documents(enumerate([*secrets, *non_secrets])), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [[span.kind for span in row.secrets] for row in results] == [
        ["learned"]
    ] * 4 + [[]] * 5


def test_held_out_recall_precision_and_calibration(spark, model):
    rows = generate_synthetic_findings(spark, 3_000, seed=1).collect()
    labels = np.array([row.is_secret for row in rows])
    probabilities = model.probabilities([Candidate(*row[:3]) for row in rows])
    predicted = probabilities >= model.threshold
    assert predicted[labels].mean() >= 0.985 and labels[predicted].mean() >= 0.95
    assert (
        abs(probabilities.mean() - labels.mean()) < 0.02
        and np.mean((probabilities - labels) ** 2) < 0.02
    )


def test_assigned_passwords_are_fully_masked(model):
    # These passwords are fake test data.
    cases = [
        ("pwd: {}", "correcthorsebattery"),
        ('password = "{}"', "P@ssw0rd!2024"),
        ('password = "{}"', "Tr0ub4dor&3xK"),
        ("passphrase: '{}' and so on", "purple ladder winter engine"),
        ("pwd={} and so on", "x7!Qz"),
    ]
    non_secrets = [
        "the key point is that the author passed",
        "a password is required for the account",
    ]
    docs = make_documents(
        enumerate(
            [*(template.format(value) for template, value in cases), *non_secrets]
        )
    )
    expected = [*(template.format("<secret>") for template, _ in cases), *non_secrets]
    assert values(mask_secrets(docs, model), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_end_to_end_span_recall(spark, model):
    rows = (
        generate_synthetic_findings(spark, 3_000, seed=1).filter("is_secret").collect()
    )
    spans_by_doc = dict(
        find_secrets(
            make_documents(enumerate("".join(row[:3]) for row in rows)), model
        ).collect()
    )
    fully_covered = [
        any(
            span.start <= len(row.before) and span.end >= len(row.before + row.value)
            for span in spans_by_doc[n]
        )
        for n, row in enumerate(rows)
    ]
    assert np.mean(fully_covered) >= 0.985


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    # Add noise to break pooling ties, where the loss is not differentiable.
    network = char_cnn.Network(
        *(
            param + rng.normal(0, 0.01, param.shape)
            for param in char_cnn.init_network(rng)
        )
    )
    windows, _ = char_cnn.encode(
        [Candidate("key = ", KEY, "\n"), Candidate("", "plain-word-1", " é")]
    )
    labels = np.array([1.0, 0.0])
    steps = [rng.normal(0, 1e-7, param.shape) for param in network]

    def compute_loss(net):
        logits = net.forward(windows)[0]
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient, step in zip(
        network._fields, network.gradients(windows, labels), steps, strict=True
    ):
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_threshold_meets_target_recall():
    scores = np.linspace(0, 0.999, 1_000)
    assert 0.9 < np.mean(scores >= char_cnn.recall_threshold(scores, 0.9)) < 0.92
    assert char_cnn.recall_threshold(scores, 1.0) == 0


def test_masking_replaces_only_secret_values(model):
    cases = {
        f'a token = "{HEX}" b': 'a token = "<secret>" b',
        f"🙂 {HEX} and Bearer {KEY}": "🙂 <secret> and Bearer <secret>",
    }
    cases["1234567890" * 700] = "<secret>"
    unchanged_rows = [row for row in make_edge_case_rows() if row[1] not in cases]
    docs = make_documents([*enumerate(cases), *unchanged_rows]).withColumn(
        "n_chars", F.lit(-1).cast("bigint")
    )
    masked_df = mask_secrets(docs, model, length_column="n_chars")
    expected = [
        *((n, text, len(text)) for n, text in enumerate(cases.values())),
        *((*row, -1) for row in unchanged_rows),
    ]
    assert masked_df.dtypes == docs.dtypes and values(
        masked_df, "doc_id", "text", "n_chars"
    ) == sort_rows(expected)


def test_rules_label_findings():
    findings = rule_labelled_findings(
        make_documents(
            [(1, f"secret: {KEY} for 1234567890123456 and {KEY}"), (2, None)]
        )
    )
    assert values(findings, "value", "is_secret") == [
        ("1234567890123456", False),
        (KEY, True),
    ]


def test_empty_input_returns_no_rows_and_fails_training(model):
    assert find_secrets(make_documents([]), model).collect() == []
    with pytest.raises(ValueError, match="too few"):
        train_secret_model(rule_labelled_findings(make_documents([])))


def test_job_reports_rule_based_spans(spark, sample):
    expected = []
    for row in query(
        sample, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist():
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert values(jobs.secret_spans(spark, sample)) == expected
