"""Job entry points for return statistics. They read ``asset_returns`` and, for portfolios, ``holdings``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.returns import assets, portfolios
from tallymill.sources.warehouse import Inputs


def return_statistics(
    spark: SparkSession,
    input_dir: str,
    *,
    benchmark: str = assets.BENCHMARK,
    benchmark_amount: float = assets.BENCHMARK_AMOUNT,
    asset_amount: float = assets.ASSET_AMOUNT,
) -> DataFrame:
    """Compute each asset's mean, volatility, correlation and beta, and its effect on a benchmark portfolio."""
    return assets.return_statistics(
        _read_returns(spark, input_dir), benchmark, benchmark_amount, asset_amount
    )


def benchmark_betas(
    spark: SparkSession,
    input_dir: str,
    *,
    benchmarks: Sequence[str] = assets.MARKET_INDEXES,
) -> DataFrame:
    """Compute each asset's covariance, correlation and beta against each benchmark."""
    return assets.benchmark_betas(_read_returns(spark, input_dir), benchmarks)


def rolling_risk(
    spark: SparkSession,
    input_dir: str,
    *,
    benchmark: str = assets.BENCHMARK,
    months: int = 12,
) -> DataFrame:
    """Compute each asset's mean, volatility and beta over a rolling window of observed months."""
    return assets.rolling_risk(_read_returns(spark, input_dir), benchmark, months)


def return_drawdowns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each asset's total return and maximum drawdown."""
    return assets.return_drawdowns(_read_returns(spark, input_dir))


def portfolio_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each holding's weight as a percentage of its portfolio."""
    return portfolios.portfolio_weights(Inputs(spark, input_dir).read("holdings"))


def portfolio_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the mean and volatility of each portfolio's weighted monthly return."""
    return portfolios.portfolio_performance(
        *Inputs(spark, input_dir).read_all("holdings", "asset_returns")
    )


def _read_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).read("asset_returns")
