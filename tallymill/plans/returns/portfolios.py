"""Weights and performance metrics for any number of portfolios."""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numeric import percent_half_even
from tallymill.operators.sizing import estimate_partition_count
from tallymill.operators.skew import KeySubset, apply_with_skew_split, join_skewed
from tallymill.plans.returns.assets import filter_valid_returns
from tallymill.sources.workspace import ship_package

HOLDINGS_PER_TASK = 500_000
HOLDINGS_PER_BLOCK = 3_000_000

_MONTH_COLUMNS = {number: f"month_{number}" for number in range(1, 13)}
_MIN_YEAR_SENTINEL = -(2**31)


def portfolio_weights(holdings: DataFrame) -> DataFrame:
    """Sum ``amount`` per portfolio and asset, and add its percentage weight rounded to two decimals."""
    count = holdings.count()
    return apply_with_skew_split(
        holdings,
        ["portfolio_id"],
        lambda subset: _aggregate_positions(subset, holdings, count),
    ).drop("holdings")


def portfolio_performance(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the mean and volatility of each portfolio's monthly return in percent, using ``portfolio_weights``.

    A month is included only if every held asset has a return for it. Returns are pivoted to one row per
    asset and year with a column per month. A missing return becomes NaN, which propagates to that month's sum.
    """
    month = F.month("month_start")
    count = holdings.count()
    asset_years = (
        filter_valid_returns(returns)
        .dropna(subset="month_start")
        .groupBy("asset", F.year("month_start").alias("year"))
        .agg(
            *(
                F.max(F.when(month == number, F.col("ret"))).alias(name)
                for number, name in _MONTH_COLUMNS.items()
            )
        )
    )

    def compute_stats(subset: KeySubset) -> DataFrame:
        positions = _aggregate_positions(subset, holdings, count).select(
            "portfolio_id",
            "holdings",
            "asset",
            F.col("weight_pct").cast("double").alias("weight"),
        )
        if subset.is_hot:
            return _compute_stats_by_partial_sums(
                join_skewed(positions, asset_years, ["asset"], "left", probe=holdings)
            )
        return _compute_stats_by_blocks(positions, asset_years, holdings, count)

    rounded_cols = {name: F.bround(name, 2) for name in ("mean_pct", "volatility_pct")}
    return apply_with_skew_split(holdings, ["portfolio_id"], compute_stats).withColumns(
        rounded_cols
    )


def _aggregate_positions(
    subset: KeySubset, holdings: DataFrame, count: int
) -> DataFrame:
    """Aggregate to one row per portfolio and asset, with its weight and the portfolio's number of ``holdings``.

    Each task aggregates and sorts in memory, so the number of partitions scales with the total row ``count``.
    """
    subset_holdings = subset.gather(
        holdings, estimate_partition_count(holdings, count, HOLDINGS_PER_TASK)
    )
    amounts = subset_holdings.groupBy("portfolio_id", "asset").agg(
        F.sum("amount").alias("amount")
    )
    weight = percent_half_even(F.col("amount"), F.col("total")).cast("decimal(5,2)")
    totals = {"total": F.sum("amount"), "holdings": F.count("*")}
    return (
        subset.with_totals(amounts, totals)
        .withColumn("weight_pct", weight)
        .drop("total")
    )


def _compute_stats_by_partial_sums(position_years: DataFrame) -> DataFrame:
    """Compute statistics for a few very large portfolios, using partial aggregation within each task."""
    portfolio_years = position_years.groupBy("portfolio_id", "holdings", "year").agg(
        (F.count("*") == F.col("holdings")).alias("has_all_assets"),
        *(
            F.sum(F.coalesce(name, F.lit(math.nan)) * F.col("weight")).alias(name)
            for name in _MONTH_COLUMNS.values()
        ),
    )
    monthly_return = F.explode_outer(
        F.when(F.col("has_all_assets"), F.array(*_MONTH_COLUMNS.values()))
    )
    valid_return = F.when(~F.isnan("percent"), F.col("percent"))
    return (
        portfolio_years.withColumn("percent", monthly_return)
        .groupBy("portfolio_id", "holdings")
        .agg(
            F.count(valid_return).alias("months"),
            F.avg(valid_return).alias("mean_pct"),
            F.stddev_samp(valid_return).alias("volatility_pct"),
        )
    )


def _compute_stats_by_blocks(
    positions: DataFrame, asset_years: DataFrame, holdings: DataFrame, count: int
) -> DataFrame:
    """Compute statistics for many portfolios by hash-partitioning them into blocks of bounded size.

    An asset's returns are replicated once per block that holds it, rather than once per portfolio. Each task
    processes one block: the positions first, then the returns year by year. Monthly sums are never shuffled.
    """
    num_blocks = estimate_partition_count(holdings, count, HOLDINGS_PER_BLOCK)
    asset_holders = (
        positions.withColumn(
            "block", F.pmod(F.xxhash64("portfolio_id"), F.lit(num_blocks)).cast("int")
        )
        .repartition(
            estimate_partition_count(holdings, count, HOLDINGS_PER_TASK),
            "block",
            "asset",
        )
        .groupBy("block", "asset")
        .agg(F.collect_list(F.struct("portfolio_id", "weight")).alias("holders"))
    )
    year_struct = F.struct("year", F.array(*_MONTH_COLUMNS.values()).alias("returns"))
    return_series = asset_years.groupBy("asset").agg(
        F.collect_list(year_struct).alias("years")
    )
    years_with_leading_null = F.array_prepend(
        F.coalesce("years", F.array()), F.lit(None)
    )
    blocks_df = (
        join_skewed(asset_holders, return_series, ["asset"], "left", probe=holdings)
        .repartitionById(num_blocks, "block")
        .select("asset", "holders", F.inline(years_with_leading_null))
        .withColumn("holders", F.when(F.col("year").isNull(), F.col("holders")))
        .fillna({"year": _MIN_YEAR_SENTINEL})
        .sortWithinPartitions("year")
    )
    ship_package(blocks_df.sparkSession)
    stats_schema = (
        "holdings bigint, months bigint, mean_pct double, volatility_pct double"
    )
    return blocks_df.mapInArrow(
        _compute_block_statistics,
        f"portfolio_id {dict(positions.dtypes)['portfolio_id']}, {stats_schema}",
    )


def _compute_block_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the mean and volatility of a block's portfolios month by month, using Welford's online algorithm."""
    year_batches = _rebatch_by_year(batches)
    if (asset_holders := next(year_batches, None)) is None:
        return
    asset_holders = asset_holders.sort_by("asset")
    ids, weights = asset_holders["holders"].flatten().flatten()
    ids = ids.dictionary_encode(null_encoding="encode")
    asset_idx = pc.list_parent_indices(asset_holders["holders"]).to_numpy()
    portfolio_idx = ids.indices.to_numpy().astype(np.intp)
    has_weights = (
        np.bincount(portfolio_idx, weights.is_valid().to_numpy(zero_copy_only=False))
        > 0
    )
    weights = weights.fill_null(0).to_numpy()
    month_counts, sums, means, sum_sq_devs = np.zeros((4, len(ids.dictionary)))
    for batch in year_batches:
        returns = np.full((len(_MONTH_COLUMNS), len(asset_holders)), math.nan)
        batch_asset_idx = pc.index_in(batch["asset"], asset_holders["asset"]).to_numpy()
        returns[:, batch_asset_idx] = (
            batch["returns"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
            .T
        )
        for month_returns in returns:
            portfolio_returns = np.bincount(
                portfolio_idx, month_returns[asset_idx] * weights
            )
            valid_idx = np.flatnonzero(has_weights & ~np.isnan(portfolio_returns))
            portfolio_returns = portfolio_returns[valid_idx]
            deviations = portfolio_returns - means[valid_idx]
            month_counts[valid_idx] += 1
            sums[valid_idx] += portfolio_returns
            means[valid_idx] += deviations / month_counts[valid_idx]
            sum_sq_devs[valid_idx] += deviations * (
                portfolio_returns - means[valid_idx]
            )
    yield pa.record_batch(
        {
            "portfolio_id": ids.dictionary,
            "holdings": np.bincount(portfolio_idx),
            "months": month_counts.astype(np.int64),
            "mean_pct": pa.array(
                sums / np.maximum(month_counts, 1), mask=month_counts < 1
            ),
            "volatility_pct": pa.array(
                np.sqrt(sum_sq_devs / np.maximum(month_counts - 1, 1)),
                mask=month_counts < 2,
            ),
        }
    )


def _rebatch_by_year(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split and concatenate batches into one batch per year. The input must be sorted by ``year``."""

    def iter_year_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch["year"].to_numpy(), return_index=True)
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for _, slices in groupby(
        iter_year_slices(), key=lambda year_slice: year_slice["year"][0].as_py()
    ):
        yield pa.concat_batches(slices)
