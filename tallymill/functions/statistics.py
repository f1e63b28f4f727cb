"""Statistical aggregates that return null for a constant series instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values.

    Comparing the variance with zero is unreliable, because merging partial aggregates introduces rounding error.
    """
    return F.min(value) < F.max(value)


def nonzero_variance(value: Column | str) -> Column:
    """Return the sample variance, or null if all values are equal, so it is safe to use as a divisor."""
    return F.when(has_multiple_values(value), F.var_samp(value))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of rows that have both values. Return null if either column is constant."""
    stddev_product = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_samp(x, y), stddev_product),
    )
