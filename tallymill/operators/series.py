"""Window expressions for period-over-period comparisons.

Each time series has one row per period, so window partition sizes are bounded by the number of periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def previous_value(
    value_col: Column | str, series_keys: Sequence[str], period_col: Column | str
) -> Column:
    """Return the previous row's value in the series, regardless of gaps between periods, or null for the first row."""
    return F.lag(value_col).over(Window.partitionBy(*series_keys).orderBy(period_col))


def previous_or_current_value(
    value_col: str, series_keys: Sequence[str], period_col: str
) -> Column:
    """Like ``previous_value``, but the first row falls back to its own value so that its change is 0.

    A single-row series has nothing to compare against and returns null.
    """
    window = Window.partitionBy(*series_keys).orderBy(period_col)
    has_previous = F.lag(period_col).over(window).isNotNull()
    has_next = F.lead(period_col).over(window).isNotNull()
    return F.when(has_previous, F.lag(value_col).over(window)).when(
        has_next, F.col(value_col)
    )


def lag_period_or_current(
    value_col: str, series_keys: Sequence[str], period_col: str
) -> Column:
    """Like ``previous_or_current_value``, for a value repeated on every row of a coarser period with a numeric ID."""
    window = Window.partitionBy(*series_keys).orderBy(period_col)
    preceding_window = window.rangeBetween(Window.unboundedPreceding, -1)
    full_window = window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_previous = F.min(period_col).over(full_window) < F.col(period_col)
    has_next = F.max(period_col).over(full_window) > F.col(period_col)
    return F.when(has_previous, F.last(value_col).over(preceding_window)).when(
        has_next, F.col(value_col)
    )
