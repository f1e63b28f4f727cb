"""Detect and mask credentials using regex rules, plus a character-level CNN for secrets the rules miss.

Every rule match is treated as a secret. In addition, values that follow a credential keyword and
tokens that look machine-generated become candidates, which the CNN classifies from their
characters and surrounding context.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallymill.llm.batches import (
    Batches,
    Columns,
    split_batches,
    split_text_batches,
    make_arrow_udf,
    map_batches,
)
from tallymill.llm.char_cnn import (
    AFTER,
    BEFORE,
    Candidate,
    Classifier,
    train_classifier,
)
from tallymill.llm.corpus import bounded_sample, null_to_empty, select_texts

RULES = ("assign", "access", "hex")
LEARNED = "learned"

_TOKEN_CHAR = "[A-Za-z0-9+/_.=-]"
# Each rule has a full pattern and a looser prefilter that lets Arrow skip most texts in linear time.
_RULE_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?({_TOKEN_CHAR}+)"""
        ),
        "(?i)passw|secret|token|api_?key",
    ),
    "access": (re.compile("(AKIA[A-Z0-9]{12,})"), "AKIA"),
    "hex": (re.compile("([0-9a-f]{32,})"), "[0-9a-f]{32}"),
}
_SHORTEST_VALUE, _SHORTEST_UNANNOUNCED = 8, 16
_TOKEN_PATTERN = re.compile(
    r"[A-Za-z0-9+/_.-]{7,}[A-Za-z0-9+/_-](?:==?(?![A-Za-z0-9]))?"
)
_MACHINE_GENERATED_PATTERN = re.compile("[0-9]|[a-z][A-Z]")
_CREDENTIAL_KEYWORDS = "pass|pwd|secret|token|key|auth|bearer|credential"
_VALUE_PREFIX_PATTERN = re.compile(
    rf"""(?ai)(?:[:=]|(?:{_CREDENTIAL_KEYWORDS})\w*(?: is)? ) *["']?\Z"""
)
# Without an assignment operator, require a keyword or known suffix to end the word, excluding "passenger" and "author".
_CREDENTIAL_ASSIGNMENT_PATTERN = re.compile(
    rf"""(?ai)(?:{_CREDENTIAL_KEYWORDS})(?:\w*+["']?[ \t]*(?:=>|:=|[:=]=*)[ \t]*"""
    r"|(?:word|wd|phrase|s)?(?: is:?)?[ \t]+|(?P<mention>\w*+))"
)
_QUOTED_VALUE = re.compile(r"""(["'`])((?:\\.|(?!\1).)*+)\1""")
_BARE_VALUE = re.compile(r"""(["'`]?+)(\S+)""")
_CLOSING_PUNCTUATION = ".,;:)]}\"'`"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "probability": pa.float64(),
        }
    )
)


class _Finding(NamedTuple):
    kind: str
    start: int
    value_start: int
    end: int

    def in_context(self, text: str) -> Candidate:
        before = text[max(self.value_start - BEFORE, 0) : self.value_start]
        return Candidate(
            before, text[self.value_start : self.end], text[self.end : self.end + AFTER]
        )


def train_secret_model(
    findings: DataFrame, *, recall: float = 0.99, max_rows: int = 16_000
) -> Classifier:
    """Train a classifier for the target ``recall`` on a hash-based sample of at most ``max_rows`` distinct findings.

    ``findings`` has columns ``before``, ``value``, ``after`` and ``is_secret``. Rows with a null value or label
    are dropped. Raises ``ValueError`` if there are too few findings for each of five folds to contain both labels.
    """
    valid_df = findings.dropna(subset=["value", "is_secret"]).select(
        null_to_empty("before").alias("before"),
        "value",
        null_to_empty("after").alias("after"),
        "is_secret",
    )
    sample = bounded_sample(valid_df.distinct(), max_rows).collect()
    return train_classifier(
        [Candidate(*row[:3]) for row in sample],
        np.array([row[3] for row in sample], bool),
        recall,
    )


def rule_labelled_findings(docs: DataFrame) -> DataFrame:
    """Label the findings that need no manual review: rule matches as secrets, standalone numbers as non-secrets."""

    def label_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches):
            rows = []
            for text, findings in _extract_findings(batch["text"]):
                credential_starts = (
                    {start for start, _ in _credential_value_spans(text)}
                    if findings
                    else ()
                )
                for finding in findings:
                    candidate = finding.in_context(text)
                    is_number = (
                        candidate.value.isdigit()
                        and finding.start not in credential_starts
                    )
                    if (
                        finding.kind != LEARNED
                        or is_number
                        and not _VALUE_PREFIX_PATTERN.search(candidate.before)
                    ):
                        rows.append((*candidate, finding.kind != LEARNED))
            if rows:
                yield zip(*rows, strict=True)

    return map_batches(
        select_texts(docs),
        label_batches,
        "before string, value string, after string, is_secret boolean",
    )


def find_secrets(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return each row's ``secrets`` as spans with ``kind``, ``start``, ``end`` and the model's ``probability``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then in ``RULES`` order.
    An assignment span includes the credential keyword. Spans from different rules may overlap, but a
    ``learned`` span is never contained in another. Empty or null text yields an empty array.
    """

    @make_arrow_udf(docs, from_arrow_type(_SPANS_TYPE))
    def scan_udf(column: pa.Array) -> pa.Array:
        scanned = _detect_secrets(column, model)
        return pa.array(
            [
                [(f.kind, f.start, f.end, prob) for f, prob in secrets]
                for _, secrets in scanned
            ],
            _SPANS_TYPE,
        )

    return select_texts(docs).select("doc_id", scan_udf("text").alias("secrets"))


def mask_secrets(
    docs: DataFrame,
    model: Classifier,
    mask: str = "<secret>",
    *,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mask``, preserving all rows and columns. Null text stays null.

    In modified rows, ``length_column`` is updated to the new character count.
    """

    @make_arrow_udf(docs, "string")
    def mask_udf(column: pa.Array) -> pa.Array:
        scanned = _detect_secrets(column, model)
        return pa.array(
            [
                _mask_text(text, secrets, mask) if secrets else None
                for text, secrets in scanned
            ],
            pa.string(),
        )

    masked_column = f"masked_{uuid.uuid4().hex}"
    updates = {"text": F.coalesce(masked_column, "text")}
    if length_column in docs.columns:
        updates[length_column] = F.coalesce(F.length(masked_column), length_column)
    return (
        docs.withColumn(masked_column, mask_udf(null_to_empty("text")))
        .withColumns(updates)
        .drop(masked_column)
    )


def is_rule(span: Column) -> Column:
    return span["kind"] != LEARNED


def _detect_secrets(
    column: pa.Array, model: Classifier
) -> Iterator[tuple[str, list[tuple[_Finding, float]]]]:
    for batch in split_text_batches(column):
        scanned = list(_extract_findings(batch))
        probs = iter(
            model.probabilities(
                [f.in_context(text) for text, findings in scanned for f in findings]
            )
        )
        for text, findings in scanned:
            scored = zip(findings, islice(probs, len(findings)), strict=True)
            yield text, list(_filter_findings(scored, model.threshold))


def _extract_findings(column: pa.Array) -> Iterator[tuple[str, list[_Finding]]]:
    """Yield each text with its rule matches and classifier candidates, sorted by start offset."""
    prefilters = {kind: regex for kind, (_, regex) in _RULE_PATTERNS.items()} | {
        LEARNED: _MACHINE_GENERATED_PATTERN.pattern
    }
    prefilters["named"] = f"(?i){_CREDENTIAL_KEYWORDS}"
    prefilter_hits = {
        kind: pc.match_substring_regex(column, regex).to_pylist()
        for kind, regex in prefilters.items()
    }
    for row_idx, text in enumerate(column.to_pylist()):
        rule_matches = [
            _Finding(kind, match.start(), *match.span(1))
            for kind, (pattern, _) in _RULE_PATTERNS.items()
            if prefilter_hits[kind][row_idx]
            for match in pattern.finditer(text)
            if len(match[1]) >= _SHORTEST_VALUE
        ]
        rule_matches.sort(key=lambda f: f.start)
        candidate_spans = set(
            _machine_generated_spans(text) if prefilter_hits[LEARNED][row_idx] else ()
        )
        candidate_spans.update(
            _credential_value_spans(text) if prefilter_hits["named"][row_idx] else ()
        )
        yield text, sorted(
            [
                *rule_matches,
                *_exclude_rule_matches(text, candidate_spans, rule_matches),
            ],
            key=lambda f: f.start,
        )


def _machine_generated_spans(text: str) -> Iterator[tuple[int, int]]:
    for token in _TOKEN_PATTERN.finditer(text):
        start, end = token.span()
        if _MACHINE_GENERATED_PATTERN.search(token[0]) and (
            end - start >= _SHORTEST_UNANNOUNCED
            or _VALUE_PREFIX_PATTERN.search(text, max(start - BEFORE, 0), start)
        ):
            yield start, end


def _credential_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span after each credential keyword, of any length or characters, up to a closing quote or whitespace.

    To keep the scan linear, an unquoted value nested in another ends at the next keyword; the outer span covers the rest.
    """
    keyword_spans = [
        m.span()
        for m in _CREDENTIAL_ASSIGNMENT_PATTERN.finditer(text)
        if m["mention"] is None
    ]
    max_end = 0
    for (_, start), (next_start, _) in pairwise([*keyword_spans, (len(text), None)]):
        limit = next_start if start < max_end else len(text)
        value_match = _QUOTED_VALUE.match(text, start) or _BARE_VALUE.match(
            text, start, limit
        )
        if value_match and value_match[2]:
            max_end = max(max_end, value_match.end())
            yield value_match.span(2)


def _exclude_rule_matches(
    text: str, spans: set[tuple[int, int]], rule_matches: list[_Finding]
) -> Iterator[_Finding]:
    """Yield spans not covered by a rule match (ignoring closing punctuation), sorted by start, then longest first."""
    starts = [f.start for f in rule_matches]
    max_ends = list(accumulate((f.end for f in rule_matches), max, initial=0))
    for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
        covered_end = max_ends[bisect_left(starts, start + 1)]
        if covered_end <= start or text[covered_end:end].strip(_CLOSING_PUNCTUATION):
            yield _Finding(LEARNED, start, start, end)


def _filter_findings(
    scored: Iterator[tuple[_Finding, float]], threshold: float
) -> Iterator[tuple[_Finding, float]]:
    """Yield all rule matches, plus candidates that meet ``threshold`` and are not contained in an accepted span."""
    max_end = 0
    for finding, prob in scored:
        if finding.kind != LEARNED or prob >= threshold and finding.end > max_end:
            max_end = max(max_end, finding.end)
            yield finding, prob


def _mask_text(text: str, secrets: list[tuple[_Finding, float]], mask: str) -> str:
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding, _ in secrets
    ):
        if start > cursor or not segments:
            segments += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])
