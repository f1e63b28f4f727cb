"""Per-asset risk and return metrics, both standalone and relative to a benchmark."""

from collections.abc import Sequence
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.numeric import is_finite
from tallymill.functions.statistics import correlation

BENCHMARK = "IDX_BROAD"
MARKET_INDEXES = (BENCHMARK, "IDX_TECH", "IDX_BOND")
# Model portfolio allocations to the benchmark and to the asset being analysed.
BENCHMARK_AMOUNT = 975_000
ASSET_AMOUNT = 25_000


def filter_valid_returns(returns: DataFrame) -> DataFrame:
    """Drop rows whose return is null, NaN or infinite."""
    return returns.filter(is_finite(F.col("ret")))


def get_benchmark_series(returns: DataFrame, benchmarks: Sequence[str]) -> DataFrame:
    """Select each benchmark's valid returns and full-series variance, for joining by month.

    The result has only one row per requested benchmark and month, so it is small enough to broadcast.
    Shuffling by month would concentrate all assets in a few dozen tasks.
    """
    asset_window = Window.partitionBy("asset")
    has_variance = F.min("ret").over(asset_window) < F.max("ret").over(asset_window)
    benchmark_returns = filter_valid_returns(returns).filter(
        F.col("asset").isin(*benchmarks)
    )
    return F.broadcast(
        benchmark_returns.select(
            F.col("asset").alias("benchmark"),
            "month_start",
            F.col("ret").alias("benchmark_ret"),
            F.when(has_variance, F.var_samp("ret").over(asset_window)).alias(
                "benchmark_variance"
            ),
        )
    )


def return_statistics(
    returns: DataFrame,
    benchmark: str = BENCHMARK,
    benchmark_amount: float = BENCHMARK_AMOUNT,
    asset_amount: float = ASSET_AMOUNT,
) -> DataFrame:
    """Compute each asset's mean, volatility, correlation and beta, and its model portfolio's mean and volatility.

    The asset's mean and volatility use all its valid returns; the other metrics use only months that
    overlap with the benchmark. Beta divides by the variance of all benchmark returns, overlapping or not.
    """
    benchmark_weight, asset_weight = _to_percent_weights(benchmark_amount, asset_amount)
    ret = F.when(is_finite(F.col("ret")), F.col("ret"))
    benchmark_ret = F.col("benchmark_ret")
    has_both_returns = ret.isNotNull() & benchmark_ret.isNotNull()
    monthly_returns = returns.join(
        get_benchmark_series(returns, [benchmark]), "month_start", "left"
    ).select(
        "asset",
        "benchmark_variance",
        ret.alias("ret"),
        F.when(has_both_returns, ret).alias("own"),
        F.when(has_both_returns, benchmark_ret).alias("market"),
        (benchmark_ret * benchmark_weight / 100 + ret * asset_weight / 100).alias(
            "portfolio"
        ),
    )
    return monthly_returns.groupBy("asset").agg(
        F.bround(100 * F.avg("ret"), 2).alias("mean_pct"),
        F.bround(100 * F.stddev_samp("ret"), 2).alias("volatility_pct"),
        F.bround(correlation("own", "market"), 4).alias("correlation"),
        F.bround(
            F.try_divide(F.covar_samp("own", "market"), F.max("benchmark_variance")), 2
        ).alias("beta"),
        F.bround(100 * F.avg("portfolio"), 2).alias("portfolio_mean_pct"),
        F.bround(100 * F.stddev_samp("portfolio"), 2).alias("portfolio_volatility_pct"),
    )


def benchmark_betas(
    returns: DataFrame, benchmarks: Sequence[str] = MARKET_INDEXES
) -> DataFrame:
    """Compute covariance, correlation and beta for asset-benchmark pairs with at least two overlapping months."""
    covariance = F.covar_samp("ret", "benchmark_ret")
    return (
        filter_valid_returns(returns)
        .join(get_benchmark_series(returns, benchmarks), "month_start")
        .groupBy("asset", "benchmark")
        .agg(
            F.count("*").alias("months"),
            covariance.alias("covariance"),
            correlation("ret", "benchmark_ret").alias("correlation"),
            F.try_divide(covariance, F.max("benchmark_variance")).alias("beta"),
        )
        .filter(F.col("months") >= 2)
    )


def rolling_risk(
    returns: DataFrame, benchmark: str = BENCHMARK, months: int = 12
) -> DataFrame:
    """Compute rolling mean, volatility and beta over each asset's last ``months`` months shared with the benchmark."""
    asset_window = Window.partitionBy("asset").orderBy("month_start")
    rolling_window = asset_window.rowsBetween(1 - months, 0)
    benchmark_has_variance = F.min("benchmark_ret").over(rolling_window) < F.max(
        "benchmark_ret"
    ).over(rolling_window)
    return (
        filter_valid_returns(returns)
        .join(get_benchmark_series(returns, [benchmark]), "month_start")
        .select(
            "asset",
            "month_start",
            (100 * F.avg("ret").over(rolling_window)).alias("mean_pct"),
            (100 * F.stddev_samp("ret").over(rolling_window)).alias("volatility_pct"),
            F.when(
                benchmark_has_variance,
                F.regr_slope("ret", "benchmark_ret").over(rolling_window),
            ).alias("beta"),
            F.row_number().over(asset_window).alias("months_so_far"),
        )
        .filter(F.col("months_so_far") >= months)
        .drop("months_so_far")
    )


def return_drawdowns(returns: DataFrame) -> DataFrame:
    """Compute each asset's compounded return and maximum drawdown. Monthly losses are capped at 100%."""
    cumulative_window = (
        Window.partitionBy("asset")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_value = F.product(F.greatest(1 + F.col("ret"), F.lit(0.0))).over(
        cumulative_window
    )
    peak = F.greatest(F.max("value").over(cumulative_window), F.lit(1.0))
    return (
        filter_valid_returns(returns)
        .withColumn("value", cumulative_value)
        .withColumn("drawdown", 1 - F.col("value") / peak)
        .groupBy("asset")
        .agg(
            F.count("*").alias("months"),
            (F.max_by("value", "month_start") - 1).alias("total_return"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def _to_percent_weights(*amounts: float) -> list[float]:
    """Convert amounts to percentages of their sum, rounded to two decimals."""
    decimals = [Decimal(str(amount)) for amount in amounts]
    if sum(decimals) == 0:
        raise ValueError("the amounts of a portfolio must not add up to zero")
    return [
        float((100 * amount / sum(decimals)).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for amount in decimals
    ]
