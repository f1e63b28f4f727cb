"""Text-processing column expressions that run entirely in the JVM in near-linear time."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``. Spark otherwise re-evaluates each use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a Hillis-Steele scan in log(n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def stride_exponents(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array)).cast("int"))

    return let(
        numbers, lambda array: F.aggregate(stride_exponents(array), array, scan_step)
    )


def find_regex_spans(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping regex matches, or null if there are none.

    Each match is a struct of ``value``, ``start``, ``end``, ``before`` and ``after``. Offsets are in code
    points, zero-based and end-exclusive. The context on each side has up to ``context_chars`` characters
    and stops at the adjacent match.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, index: Column) -> Column:
            return F.struct(
                matches[index].alias("value"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                F.right(gaps[index], F.lit(context_chars)).alias("before"),
                F.left(gaps[index + 1], F.lit(context_chars)).alias("after"),
            )

        strides = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(strides, operator.add), to_span)

    def build_spans_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps)),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_null)


def replace_spans(
    text: Column, spans: Column, mask: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``mask(span)``. Spans have ``start`` and ``end`` offsets in code points.

    Overlapping spans are merged and use the mask of the earliest span, with ties going to the longest.
    """

    def with_sort_key(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(
            start, (-span["end"]).alias("longest_first"), end, mask(span).alias("mask")
        )

    def apply_masks(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), span["mask"]),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, render_span),
            slice_text(F.array_max(max_ends), F.size(characters)),
        )

    def replace_if_any(sorted_spans: Column) -> Column:
        def split_and_mask(max_ends: Column) -> Column:
            return let(
                F.split(text, ""),
                lambda characters: apply_masks(sorted_spans, max_ends, characters),
            )

        return F.when(
            F.size(sorted_spans) > 0,
            let(prefix_scan(sorted_spans["end"], F.greatest), split_and_mask),
        ).otherwise(text)

    return let(F.sort_array(F.transform(spans, with_sort_key)), replace_if_any)
