"""Skew-aware joins and group aggregates, for data where one key may hold a large share of all rows.

Adaptive query execution (AQE) never splits skewed partitions for a window, the null-supplying side of
an outer join, or a join with a side that was just aggregated by the join key. Keys are therefore split
into two subsets. Non-hot keys are shuffled and windowed as usual. The few hot keys are never shuffled
by key alone: their lookup rows and aggregates are broadcast, or the join is salted if the lookup is too large.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators import sizing
from tallymill.operators.joins import join_null_safe
from tallymill.sources.workspace import materialize

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
MAX_BROADCAST_ROWS = 1_000_000

# Target sample size and minimum sampling fraction for hot key detection.
_SAMPLE_BYTES = 1024 * 1024
_MIN_SAMPLE_FRACTION = 1e-6


@dataclass(frozen=True)
class KeySubset:
    """The hot or non-hot keys of a table. Each method operates only on rows with these keys."""

    keys: list[str]
    holds: Column
    is_hot: bool = False

    def select(self, df: DataFrame) -> DataFrame:
        return df.filter(self.holds)

    def gather(self, df: DataFrame, tasks: int | None = None) -> DataFrame:
        """Repartition non-hot rows by key, so finer groupings and aggregates need no further shuffle.

        ``tasks`` is the number of partitions and defaults to the session's configuration.
        """
        df = self.select(df)
        if self.is_hot:
            return df
        return (
            df.repartition(*self.keys)
            if tasks is None
            else df.repartition(tasks, *self.keys)
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        *,
        null_safe: bool = False,
    ) -> DataFrame:
        """Join to ``lookup``, using a salted join if its hot key rows are too large to broadcast."""
        join_fn = join_null_safe if null_safe else DataFrame.join
        if not self.is_hot:
            return join_fn(self.select(df), self.select(lookup), self.keys, how)
        # Hot keys always exist on the left side, so a right join is equivalent to an inner join.
        df = self.select(df)
        lookup = self.select(lookup)
        how = "inner" if how == "right" else how
        lookup = materialize(lookup, "hot-lookup")
        if (
            sizing.estimate_input_bytes(lookup) <= MAX_BROADCAST_BYTES
            and lookup.count() <= MAX_BROADCAST_ROWS
        ):
            return join_fn(df, F.broadcast(lookup), self.keys, how)
        num_salts = sizing.get_shuffle_partitions(df)
        salted = df.withColumn(
            "_salt", F.pmod(F.hash(F.to_json(F.struct("*"))), F.lit(num_salts))
        )
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
        )
        return join_fn(salted, replicated_lookup, [*self.keys, "_salt"], how).drop(
            "_salt"
        )

    def with_totals(self, df: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
        """Add per-key aggregates to every row. Null keys are grouped like any other value."""
        df = self.select(df)
        if not self.is_hot:
            return df.withColumns(
                {
                    name: expr.over(Window.partitionBy(self.keys))
                    for name, expr in aggs.items()
                }
            )
        aggregated = df.groupBy(self.keys).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        return join_null_safe(df, F.broadcast(aggregated), self.keys)


def apply_with_skew_split(
    df: DataFrame, keys: Sequence[str], transform: Callable[[KeySubset], DataFrame]
) -> DataFrame:
    """Apply ``transform`` separately to the hot and non-hot keys of ``df`` and union the results.

    Unless the input is small, this eagerly samples the key columns, so ``df`` should be close to a
    plain scan. Sampling only selects the execution strategy for a key; every key is still processed.
    """
    keys, key_hash = list(keys), F.xxhash64(*keys)
    hot_hashes = find_hot_key_hashes(df.select(keys))
    if not hot_hashes:
        return transform(KeySubset(keys, F.lit(True)))
    subsets = [
        KeySubset(keys, ~key_hash.isin(hot_hashes)),
        KeySubset(keys, key_hash.isin(hot_hashes), is_hot=True),
    ]
    return reduce(DataFrame.unionByName, map(transform, subsets))


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a skew-aware ``df.join(lookup, keys, how)`` for a lookup with few rows per key.

    The lookup may have null keys only if the join is ``null_safe``. If ``df`` is expensive to
    compute, pass an upstream DataFrame with the same keys as ``probe`` to sample it instead.
    """
    if how not in ("inner", "left", "right", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if df.select(*keys).dtypes != lookup.select(*keys).dtypes:
        raise ValueError(
            f"the keys {', '.join(keys)} must have the same types on both sides"
        )

    def join_subset(subset: KeySubset) -> DataFrame:
        return subset.join(df, lookup, how, null_safe=null_safe)

    if how != "right" and sizing.can_broadcast(lookup):
        return join_subset(KeySubset(list(keys), F.lit(True)))
    return apply_with_skew_split(df if probe is None else probe, keys, join_subset)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates to every row."""
    return apply_with_skew_split(df, keys, lambda subset: subset.with_totals(df, aggs))


def find_hot_key_hashes(keys_df: DataFrame) -> list[int]:
    """Return the ``xxhash64`` of keys with over half an average partition's rows (fewer than 2 * partitions keys)."""
    if sizing.is_small_input(keys_df):
        return []
    hot_key_limit = 2 * sizing.get_shuffle_partitions(keys_df)
    key_hash = F.xxhash64(*keys_df.columns)
    fraction = min(
        1.0,
        max(
            _MIN_SAMPLE_FRACTION,
            _SAMPLE_BYTES / max(sizing.estimate_input_bytes(keys_df), 1),
        ),
    )
    counts = (
        keys_df.sample(fraction, seed=0)
        .select(key_hash.alias("key"))
        .rollup("key")
        .count()
    )
    top_counts = dict(counts.orderBy(F.desc("count")).take(hot_key_limit + 1))
    sample_size = max(top_counts.values(), default=0)
    return [
        key
        for key, count in top_counts.items()
        if key is not None and count * hot_key_limit > sample_size
    ]
