"""Quality rules whose thresholds adapt to each language and source. Texts never leave the JVM.

Typical word length and uppercase ratio differ between languages and sources, so no fixed
cutoff suits them all. Each signal is summarised in a quantile sketch per language and source, and a
document fails if it lies far outside the interquartile range (IQR) of its peer group. Unlike a percentile
cutoff, this drops nothing from a source that has no outliers.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm import quantile_sketch
from tallymill.llm.corpus import null_to_empty
from tallymill.llm.expressions import let
from tallymill.operators.joins import join_null_safe
from tallymill.operators.skew import join_skewed
from tallymill.sources.workspace import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_PEER_GROUP_KEYS = ["lang", "source"]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class Signal(NamedTuple):
    """A ratio of two counts. ``min_spread`` is a lower bound on its IQR, since both quartiles may be zero."""

    amount: str
    per: str
    min_spread: float
    can_be_too_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.9, can_be_too_low=True),
    "symbols": Signal("n_symbols", "n_words", 0.03),
    "capitals": Signal("n_capitals", "word_chars", 0.06),
    "repeated_lines": Signal("n_dup_lines", "n_lines", 0.15),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.08),
}


def apply_quality_rules(
    docs: DataFrame, *, fence: float = 3.0, min_peers: int = 200
) -> DataFrame:
    """Fit thresholds on all rows and apply them. Requires ``doc_id``, ``text``, ``lang`` and ``source`` columns."""
    counts = materialize(text_counts(docs), "text-counts")
    return apply_thresholds(
        counts,
        adaptive_thresholds(signal_sketches(counts), fence=fence, min_peers=min_peers),
    )


def text_counts(docs: DataFrame) -> DataFrame:
    """Compute the per-row counts that the rules use. All counts are zero for an empty or null text.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts the non-blank lines that duplicate an
    earlier line. ``n_repeat_words`` counts the words covered by any 8-gram that occurs more than once.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        "doc_id", *_PEER_GROUP_KEYS, null_to_empty("text").alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return tokenized.select(
        "doc_id",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
        *_PEER_GROUP_KEYS,
    )


def signal_sketches(counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``signal``. Sketches of several batches can be unioned."""
    values = counts.select(
        *_PEER_GROUP_KEYS,
        *(_signal_value(signal).alias(name) for name, signal in SIGNALS.items()),
    )
    unpivoted = values.unpivot(_PEER_GROUP_KEYS, list(SIGNALS), "signal", "value")
    return quantile_sketch.build_sketches(
        unpivoted, [*_PEER_GROUP_KEYS, "signal"], "value"
    )


def adaptive_thresholds(
    sketches: DataFrame, *, fence: float = 3.0, min_peers: int = 200
) -> DataFrame:
    """Compute each signal's ``limits`` per ``lang`` and ``source``, at ``fence`` IQRs beyond its quartiles.

    A group with fewer than ``min_peers`` documents falls back to the quartiles of its language, and then
    to the global quartiles, by merging sketches. A null language or source forms its own group.
    """

    def compute_quartiles(keys: list[str], name: str, min_count: int) -> DataFrame:
        quartiles = quantile_sketch.quantiles(
            sketches, [*keys, "signal"], {"first": 0.25, "third": 0.75}
        )
        return quartiles.select(
            *keys,
            "signal",
            F.when(F.col("count") >= min_count, F.struct("first", "third")).alias(name),
        )

    sketches = materialize(sketches, "sketches")
    group_quartiles = compute_quartiles(_PEER_GROUP_KEYS, "own", min_peers)
    lang_quartiles = compute_quartiles(["lang"], "language", min_peers)
    global_quartiles = F.broadcast(compute_quartiles([], "everyone", 0))
    all_quartiles = join_null_safe(
        group_quartiles, lang_quartiles, ["lang", "signal"]
    ).join(global_quartiles, "signal")
    effective_quartiles = F.coalesce("own", "language", "everyone")
    margin = fence * F.greatest(
        effective_quartiles["third"] - effective_quartiles["first"],
        _by_signal(lambda signal: signal.min_spread),
    )
    lower_bound = F.when(
        _by_signal(lambda signal: signal.can_be_too_low),
        effective_quartiles["first"] - margin,
    ).otherwise(0.0)
    limit_entry = F.struct(
        "signal",
        F.struct(
            lower_bound.alias("low"),
            (effective_quartiles["third"] + margin).alias("high"),
        ),
    )
    return all_quartiles.groupBy(_PEER_GROUP_KEYS).agg(
        F.map_from_entries(F.collect_list(limit_entry)).alias("limits")
    )


def apply_thresholds(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``base_failed``, the ``out_of_range`` signals, and ``kept``, which is true if all checks pass.

    Regardless of peer group, a text fails the base rules if it has under 20 words (including empty and null texts)
    or over 30% repeated words. Limits are inclusive, and a group without limits has no out-of-range signals.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | too_repetitive
    out_of_range = F.array_compact(
        F.array(*(F.when(~_within_limits(name), name) for name in SIGNALS))
    )
    return join_skewed(
        counts,
        materialize(thresholds, "thresholds"),
        _PEER_GROUP_KEYS,
        "left",
        null_safe=True,
    ).select(
        *counts.drop(*_PEER_GROUP_KEYS).columns,
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(out_of_range) == 0)).alias("kept"),
        out_of_range.alias("out_of_range"),
        *_PEER_GROUP_KEYS,
    )


def _signal_value(signal: Signal) -> Column:
    return F.try_divide(signal.amount, signal.per)


def _within_limits(name: str) -> Column:
    limit = F.try_element_at("limits", F.lit(name))
    return _signal_value(SIGNALS[name]).between(limit["low"], limit["high"])


def _by_signal(get_setting: Callable[[Signal], object]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("signal") == name, get_setting(signal))
            for name, signal in SIGNALS.items()
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. The full sort and comparison is skipped if all hashes differ."""
    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_ngram_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("text"), start.alias("start")
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = F.transform(
            repeat_starts,
            lambda start, i: F.least(
                start - F.get(repeat_starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    ngrams = F.transform(starts, build_ngram_entry)
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(
            F.size(F.array_distinct(hashes)) == F.size(words) - (REPEAT_WINDOW - 1), 0
        )
        .otherwise(
            let(let(F.sort_array(ngrams), find_repeat_starts), count_covered_words)
        )
    )
