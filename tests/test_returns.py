import math
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallymill.definitions import load_definition
from tallymill.plans.returns import assets, jobs, portfolios
from tests.support import (
    assert_data_equal,
    append_input_file,
    query,
    settings,
    get_shuffle_write_bytes,
    table,
    values,
)


def make_returns_df(**returns_by_asset: list):
    return table(
        "asset_returns",
        [
            {
                "asset": asset,
                "month_start": date(2020 + index // 12, index % 12 + 1, 1),
                "ret": ret,
            }
            for asset, monthly_returns in returns_by_asset.items()
            for index, ret in enumerate(monthly_returns)
        ],
    )


def make_holdings_df(**amounts: int):
    return table(
        "holdings",
        [
            {"portfolio_id": 1, "asset": asset, "amount": amount}
            for asset, amount in amounts.items()
        ],
    )


def compute_return_statistics(
    asset_returns: list, benchmark_returns: list, **amounts
) -> tuple:
    return values(
        assets.return_statistics(
            make_returns_df(A=asset_returns, M=benchmark_returns), "M", **amounts
        )
    )[0][1:]


def test_statistics_match_hand_calculated_values():
    assert compute_return_statistics([0.02, 0.10, 0.06], [0.01, 0.02, 0.03]) == (
        6.0,
        4.0,
        0.5,
        2.0,
        2.1,
        1.03,
    )


def test_beta_uses_the_variance_of_all_benchmark_months():
    assert (
        compute_return_statistics(
            [0.02, 0.10, 0.06, math.nan], [0.01, 0.02, 0.03, 0.06]
        )[3]
        == 0.43
    )


def test_weights_are_rounded_before_use():
    assert (
        compute_return_statistics([300.0], [0.0], benchmark_amount=2, asset_amount=1)[4]
        == 9999.0
    )


def test_statistics_of_short_constant_and_missing_series():
    assert compute_return_statistics([0.1, 0.1, 0.1], [0.01, 0.02, 0.03])[:4] == (
        10.0,
        0.0,
        None,
        0.0,
    )
    assert compute_return_statistics([0.01, 0.02, 0.03], [0.1, 0.1, 0.1])[2:4] == (
        None,
        None,
    )
    assert compute_return_statistics([0.1], []) == (10.0, None, None, None, None, None)
    assert (
        compute_return_statistics([None, math.inf, -math.inf], [0.01, 0.02, 0.03])
        == (None,) * 6
    )


def test_rolling_risk_skips_gaps():
    returns_df = make_returns_df(A=[0.02, None, 0.04, 0.5], M=[0.01, 0.9, 0.02, 0.02])
    rolling_stats = values(
        assets.rolling_risk(returns_df, "M", months=2).filter("asset = 'A'"),
        "mean_pct",
        "beta",
    )
    assert rolling_stats == [pytest.approx((3.0, 2.0)), pytest.approx((27.0, None))]


def test_drawdowns_count_the_starting_value_as_a_peak():
    returns_df = make_returns_df(
        falls=[-0.5, 0.5],
        rises=[1.0, -0.25, None, 1.0],
        ruined=[-3.0, 5.0],
        unknown=[math.nan],
    )
    assert values(assets.return_drawdowns(returns_df)) == [
        ("falls", 2, -0.25, 0.5),
        ("rises", 3, 2.0, 0.25),
        ("ruined", 2, -1.0, 1.0),
    ]


def test_portfolio_weights_round_half_to_even():
    weights_df = portfolios.portfolio_weights(make_holdings_df(A=1, B=3, C=796))
    assert values(weights_df, "weight_pct") == [
        (Decimal("0.12"),),
        (Decimal("0.38"),),
        (Decimal("99.50"),),
    ]


@pytest.mark.parametrize("count", [4_000, 16_000])
def test_portfolio_weights_partition_size_stays_bounded_as_holdings_grow(
    spark, monkeypatch, count
):
    monkeypatch.setattr(portfolios, "HOLDINGS_PER_TASK", 200, raising=False)
    holdings_df = spark.range(count).selectExpr(
        "id div 2 AS portfolio_id", "string(id % 7) AS asset", "5L AS amount"
    )
    partition_counts = (
        portfolios.portfolio_weights(holdings_df)
        .groupBy(F.spark_partition_id(), "weight_pct")
        .count()
        .collect()
    )
    assert {row.weight_pct for row in partition_counts} == {50} and sum(
        row["count"] for row in partition_counts
    ) == count
    assert max(row["count"] for row in partition_counts) < 300


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ({"M": 975_000, "A": 25_000}, (2, 3, 2.1, 1.03)),
        pytest.param(
            {"M": 10**9, "short": 1},
            (2, 1, 1.0, None),
            id="an asset of weight 0 still needs a return",
        ),
        ({"M": 1, "unlisted": 1}, (2, 0, None, None)),
        ({"unlisted": 1}, (1, 0, None, None)),
    ],
)
def test_portfolio_performance_matches_hand_calculated_values(amounts, expected):
    returns_df = make_returns_df(
        M=[0.01, 0.02, 0.03] + [0.5] * 20, A=[0.02, 0.10, 0.06, math.nan], short=[0.3]
    )
    assert values(
        portfolios.portfolio_performance(make_holdings_df(**amounts), returns_df)
    ) == [(1, *expected)]


@pytest.mark.parametrize("job", [jobs.portfolio_weights, jobs.portfolio_performance])
def test_portfolio_jobs_match_sql_definitions(spark, tmp_path, either_size, job):
    rng = random.Random(2)
    asset_names = [f"asset{n}" for n in range(40)]
    returns_by_asset = {
        name: [rng.gauss(0, 0.1) if rng.random() < 0.97 else None for _ in range(40)]
        for name in asset_names
    }
    portfolio_ids = [max(0, rng.randint(-100, 200)) for _ in range(1000)]
    positions = [
        {
            "portfolio_id": n,
            "asset": rng.choice(asset_names),
            "amount": rng.randint(1, 9),
        }
        for n in portfolio_ids
    ]
    append_input_file(
        tmp_path, "asset_returns", make_returns_df(**returns_by_asset).toArrow()
    )
    append_input_file(tmp_path, "holdings", positions)
    assert_data_equal(
        job(spark, tmp_path), query(tmp_path, load_definition(job.__name__))
    )


def test_return_history_is_not_shuffled_once_per_portfolio(
    spark, tmp_path, as_if_large
):
    rng = random.Random(3)
    asset_names = [f"asset{n}" for n in range(40)]
    num_portfolios = 5_000
    num_months = 120
    returns_by_asset = {
        name: [rng.gauss(0, 0.1) for _ in range(num_months)] for name in asset_names
    }
    positions = [
        (portfolio_id, asset, rng.randint(1, 9))
        for portfolio_id in range(num_portfolios)
        for asset in rng.sample(asset_names, 3)
    ]
    append_input_file(
        tmp_path, "asset_returns", make_returns_df(**returns_by_asset).toArrow()
    )
    append_input_file(tmp_path, "holdings", positions)
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        assert_data_equal(
            jobs.portfolio_performance(spark, tmp_path),
            query(tmp_path, load_definition("portfolio_performance")),
        )
    assert (
        0
        < get_shuffle_write_bytes(spark) - shuffle_bytes_before
        < num_portfolios * num_months * 8 / 2
    )


def test_portfolios_with_null_fields_or_zero_total_are_retained():
    positions = [
        (None, "A", 1),
        (None, "A", 2),
        (1, "A", 0),
        (2, "A", 1),
        (2, None, 1),
        (3, "A", 1),
        (3, "B", None),
    ]
    returns_df = make_returns_df(A=[0.01, 0.03], B=[0.5, 0.5]).union(
        table("asset_returns", [("A", None, 9.0)])
    )
    assert values(
        portfolios.portfolio_performance(
            table("holdings", positions), returns_df.union(returns_df)
        )
    ) == [
        (None, 1, 2, 2.0, 1.41),
        (1, 1, 0, None, None),
        (2, 2, 0, None, None),
        (3, 2, 2, 2.0, 1.41),
    ]
    assert (
        portfolios.portfolio_performance(make_holdings_df(), returns_df).collect() == []
    )
