"""Personal data (PII) detection by weak supervision, without labelled examples. Texts never leave the JVM.

Labelling functions vote on every candidate span, based on its format, gazetteers, placeholder patterns, and
the words before and after it. Spark counts the vote patterns over the whole corpus. From these counts,
expectation-maximisation estimates each function's accuracy, and hence each pattern's probability of being
personal data. A logistic span classifier is fitted to those probabilities, with additional span features
that no labelling function uses, and is applied as a column expression.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.corpus import null_to_empty, select_texts
from tallymill.llm.expressions import let, find_regex_spans, replace_spans
from tallymill.llm.label_model import LabelModel, fit_label_model
from tallymill.llm.logistic import fit_logistic, logit
from tallymill.llm.personal_kinds import IMPERSONAL_CUES, KINDS, UNITS, PersonalDataKind

LABELERS = ("format", "gazetteer", "placeholder", "words_before", "words_after")

_CONTEXT_CHARS = 40
# Additional classifier features, as (candidate field, regex) pairs.
_FEATURE_PATTERNS = (
    ("before", r"[:=] *\z"),
    ("before", r"(\A|\n) *\z"),
    ("after", r"\A\p{L}"),
    ("value", "[ .-]"),
)
_NO_POSITIVE_VOTE_PROBABILITY = 0.01


@dataclass(frozen=True)
class SpanModel:
    """The label model and the classifier's feature weights for one kind of personal data."""

    labelers: LabelModel
    weights: np.ndarray


def train_span_models(docs: DataFrame) -> dict[str, SpanModel]:
    """Train a model per kind on all candidates in all rows. A kind without candidates keeps the prior accuracies.

    The counts collected to the driver have at most ``3 ** 5 * 2 ** 4`` rows per kind.
    """

    def extract_patterns(kind: PersonalDataKind, candidates: Column) -> Column:
        kind_col = F.lit(kind.name).alias("kind")
        return F.transform(
            candidates,
            lambda candidate: F.struct(
                kind_col, _build_features(kind, candidate).alias("inputs")
            ),
        )

    patterns = select_texts(docs).select(
        _map_candidates_by_kind(F.col("text"), extract_patterns).alias("patterns")
    )
    pattern_counts = sorted(
        patterns.select(F.inline("patterns"))
        .groupBy("kind", "inputs")
        .count()
        .collect()
    )
    return {
        kind.name: _fit_span_model(
            [row for row in pattern_counts if row.kind == kind.name]
        )
        for kind in KINDS
    }


def find_personal_data(
    docs: DataFrame, models: Mapping[str, SpanModel], min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``spans``: ``kind``, ``start``, ``end``, ``certain`` and the classifier's ``probability``.

    Well-formed e-mail addresses, IP addresses, card numbers and international phone numbers are
    ``certain`` and always returned; other candidates must score at least ``min_probability``. Offsets are in
    code points and the end is exclusive. Spans are ordered as in ``KINDS``, then by start, and spans of
    different kinds may overlap. An empty or null text has no spans.
    """
    return select_texts(docs).select(
        "doc_id", _detect_spans(F.col("text"), models, min_probability).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame, models: Mapping[str, SpanModel], min_probability: float = 0.5
) -> DataFrame:
    """Replace each ``find_personal_data`` span with its kind, such as ``<email>``, keeping all rows and columns.

    Overlapping spans are merged and use the first span's mask. Null and empty texts are unchanged.
    """
    spans = _detect_spans(null_to_empty("text"), models, min_probability)
    return docs.withColumn(
        "text",
        replace_spans(
            F.col("text"), spans, lambda s: F.format_string("<%s>", s["kind"])
        ),
    )


def _detect_spans(
    text: Column, models: Mapping[str, SpanModel], min_probability: float
) -> Column:
    def classify_candidates(kind: PersonalDataKind, candidates: Column) -> Column:
        def score_candidate(candidate: Column) -> Column:
            weights = F.lit(models[kind.name].weights.tolist())
            weighted = F.zip_with(
                _build_features(kind, candidate),
                weights,
                lambda value, weight: value * weight,
            )
            odds_against = F.exp(
                -F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x)
            )
            return F.struct(
                F.lit(kind.name).alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                (
                    kind.check(candidate["value"]) if kind.is_certain else F.lit(False)
                ).alias("certain"),
                (1 / (1 + odds_against)).alias("probability"),
            )

        spans = F.transform(candidates, score_candidate)
        return F.filter(
            spans,
            lambda span: span["certain"] | (span["probability"] >= min_probability),
        )

    return _map_candidates_by_kind(text, classify_candidates)


def _map_candidates_by_kind(
    text: Column, func: Callable[[PersonalDataKind, Column], Column]
) -> Column:
    """Apply ``func`` to each kind's candidates in a text and concatenate the results in ``KINDS`` order."""
    hints = list(dict.fromkeys(kind.hint for kind in KINDS))

    def map_matching_kinds(hint_matches: Column) -> Column:
        results = (
            F.when(
                hint_matches[hints.index(k.hint)],
                func(k, find_regex_spans(text, k.pattern, _CONTEXT_CHARS)),
            )
            for k in KINDS
        )
        return F.flatten(F.array_compact(F.array(*results)))

    return let(F.array(*map(text.rlike, hints)), map_matching_kinds)


def _build_features(kind: PersonalDataKind, candidate: Column) -> Column:
    """Build the feature vector: the ``LABELERS`` votes, an intercept, a no-positive-vote flag and regex features."""

    def vote(positive: Column, negative: Column) -> Column:
        return F.when(negative, -1).when(positive, 1).otherwise(0)

    def is_preceded_by(cues: str) -> Column:
        return candidate["before"].rlike(
            rf"(?iU)\b({cues})\b(\W{{1,3}}(is|at|me|us|to|no|number)){{0,2}}\W{{0,4}}\z"
        )

    value = candidate["value"]
    always_false = F.lit(False)
    well_formed = kind.check(value)
    votes = F.array(
        vote(well_formed, ~well_formed),
        vote(value.rlike(kind.listed), value.rlike(kind.unlisted)),
        vote(
            always_false,
            F.regexp_replace(value, "[ ().-]", "").rlike(
                r"(?i)([0-9x])\1{6}|1234567|example|loremipsum"
            ),
        ),
        vote(is_preceded_by(kind.cues), is_preceded_by(IMPERSONAL_CUES)),
        vote(always_false, candidate["after"].rlike(rf"(?i)\A ?({UNITS})(?!\p{{L}})")),
    )
    regex_features = [
        candidate[field].rlike(pattern).cast("int")
        for field, pattern in _FEATURE_PATTERNS
    ]
    return let(
        votes,
        lambda v: F.concat(
            v, F.array(F.lit(1), (F.array_max(v) < 1).cast("int"), *regex_features)
        ),
    )


def _fit_span_model(pattern_counts: list) -> SpanModel:
    """Fit one kind's model. Candidates with no positive vote count as negatives, regardless of the class prior."""
    features = np.array([row.inputs for row in pattern_counts], float).reshape(
        -1, len(LABELERS) + 2 + len(_FEATURE_PATTERNS)
    )
    counts = np.array([row["count"] for row in pattern_counts], float)
    votes = features[:, : len(LABELERS)]
    no_positive_vote = features[:, len(LABELERS) + 1] > 0
    label_model = fit_label_model(votes, counts)
    targets = np.where(
        no_positive_vote,
        np.minimum(label_model.posteriors(votes), _NO_POSITIVE_VOTE_PROBABILITY),
        label_model.posteriors(votes),
    )
    # Regularise towards the label model, so the classifier falls back to it where data is sparse.
    prior_weights = np.pad(
        logit(
            np.array(
                [
                    *label_model.accuracies,
                    label_model.share,
                    _NO_POSITIVE_VOTE_PROBABILITY,
                ]
            )
        ),
        (0, len(_FEATURE_PATTERNS)),
    )
    return SpanModel(
        label_model,
        fit_logistic(features, targets, counts=counts, ridge=1.0, centre=prior_weights),
    )
