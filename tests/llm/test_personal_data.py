"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from tallymill.llm import jobs
from tallymill.llm.label_model import fit_label_model
from tallymill.llm.personal_data import (
    LABELERS,
    find_personal_data,
    mask_personal_data,
    train_span_models,
)
from tests.llm.samples import make_documents, make_edge_case_rows
from tests.support import sort_rows, get_physical_plan, query, values


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(
            sum(divmod(d << n % 2, 10))
            for n, d in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def untrained():
    return train_span_models(make_documents([]))


def test_rule_based_spans_match_reference_on_edge_cases():
    rng = random.Random(0)
    fragments = [
        *"@.._- +(\n🙂",
        "a@b.org",
        "x",
        "1.2.3.4",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "12",
    ]
    long_texts = [
        "1 " * 30_000,
        "a@" + "b." * 30_000 + "c",
        "+1" + "(" * 9_000,
        "1.2.3.4, " * 5_000,
    ]
    rows = [
        *enumerate(
            [*long_texts, *("".join(rng.choices(fragments, k=25)) for _ in range(400))]
        ),
        *make_edge_case_rows(),
    ]
    docs = make_documents(rows)
    results = find_personal_data(docs, train_span_models(docs)).collect()
    rule_spans = sort_rows(
        (row.doc_id, [span[:3] for span in row.spans if span.certain])
        for row in results
    )
    assert rule_spans == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize("trained", [False, True])
def test_labelers_detect_pii_not_covered_by_rules(untrained, trained):
    cases = {
        "Please ask Dr. Maria Quillfeather about it.": [("name", "Maria Quillfeather")],
        "Yesterday John Pembrooke came.": [("name", "John Pembrooke")],
        "My SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "Call me at (212) 555-0142 today": [("local_phone", "(212) 555-0142")],
        "write to jo [at] mailbox [dot] org": [
            ("spelled_email", "jo [at] mailbox [dot] org")
        ],
        "IBAN: NL91ABNA0417164300": [("iban", "NL91ABNA0417164300")],
        "She lives at 12 Juniper Street now.": [("address", "12 Juniper Street")],
        "Under the General Public License, on 12 March Next year.": [],
        "Your order 800-555-0100 and serial 000-12-3456 cost 1200 euros in the Quiet Valley.": [],
    }
    docs = make_documents(enumerate(list(cases) * 20))
    results = (
        find_personal_data(docs, train_span_models(docs) if trained else untrained)
        .orderBy("doc_id")
        .take(len(cases))
    )
    assert [
        [(s.kind, text[s.start : s.end]) for s in row.spans]
        for row, text in zip(results, cases)
    ] == list(cases.values())


def test_masking_merges_overlapping_spans_and_preserves_other_text(untrained):
    cases = {
        "🙂 jo@mailbox.org, é 8.8.4.4\n": "🙂 <email>, é <ip>\n",
        "jo@8.8.4.4.mailbox.org": "<email>",
        "8.8.4.4@mailbox.org and 4111 1111 1111 1111": "<email> and <card>",
        "8.8.4.4, " * 3_000: "<ip>, " * 3_000,
    }
    docs = make_documents([*enumerate(cases), *make_edge_case_rows()])
    masked_df = mask_personal_data(docs, untrained)
    assert masked_df.dtypes == docs.dtypes and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(masked_df)
    )
    assert values(masked_df, "doc_id", "text") == sort_rows(
        [*enumerate(cases.values()), *make_edge_case_rows()]
    )


def test_expectation_maximisation_recovers_labeler_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.97, 0.85, 0.62, 0.58, 0.55])
    labels = np.where(rng.random(20_000) < 0.3, 1, -1)
    votes = (
        labels[:, None]
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.08
    ) and model.share == pytest.approx(0.3, abs=0.05)
    assert (
        np.mean((model.posteriors(votes) > 0.5) == (labels > 0))
        > np.mean((votes.sum(axis=1) > 0) == (labels > 0)) + 0.05
    )


def test_conflicting_labeler_is_downweighted():
    docs = make_documents((n, f"order 212-555-{1000 + n} items") for n in range(200))
    accuracies = dict(
        zip(
            LABELERS,
            train_span_models(docs)["local_phone"].labelers.accuracies,
            strict=True,
        )
    )
    assert accuracies["format"] < 0.5 < accuracies["words_before"]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(untrained):
    result_df = find_personal_data(make_documents([]), untrained)
    assert result_df.collect() == []
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(find_personal_data(make_documents([(1, "a")]), untrained)),
    )


def test_job_reports_rule_based_spans(spark, sample):
    expected = []
    for row in query(
        sample, "SELECT doc_id, text FROM documents ORDER BY 1"
    ).to_pylist():
        spans = reference_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert values(jobs.personal_data_spans(spark, sample)) == expected
