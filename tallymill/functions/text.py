"""Keyword matching and text cleaning."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ANY_CHARACTER = "_"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def contains_any_keyword(text: Column, *keywords: str) -> Column:
    """Check whether the text contains any of the keywords as a substring.

    Matching is case-sensitive, and an underscore in a keyword is a single-character wildcard.
    """
    return any_of(_contains(text, keyword) for keyword in keywords)


def _contains(text: Column, keyword: str) -> Column:
    if ANY_CHARACTER not in keyword:
        return text.contains(keyword)
    escaped = keyword.replace("\\", "\\\\").replace("%", "\\%")
    # Prefilter with a substring search so that most rows skip the regex behind LIKE.
    return text.contains(max(keyword.split(ANY_CHARACTER), key=len)) & text.like(
        f"%{escaped}%"
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, else ``default``."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def escape_single_quotes(text: Column | str) -> Column:
    """Escape single quotes for downstream consumers that interpolate the value into a SQL string literal."""
    return F.replace(text, F.lit("'"), F.lit("''"))
