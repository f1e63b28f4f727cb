WITH observed AS (SELECT * FROM asset_returns WHERE isfinite(ret)),
market AS (SELECT month_start, ret AS market_ret FROM observed WHERE asset = 'IDX_BROAD'),
alone AS (SELECT asset, avg(ret) AS mean, stddev_samp(ret) AS volatility FROM observed GROUP BY asset),
paired AS (
    SELECT
        asset,
        CASE WHEN min(ret) < max(ret) AND min(market_ret) < max(market_ret) THEN corr(ret, market_ret) END AS pearson,
        covar_samp(ret, market_ret)
            / (SELECT var_samp(market_ret) FROM market HAVING min(market_ret) < max(market_ret)) AS slope,
        avg(0.975 * market_ret + 0.025 * ret) AS portfolio_mean,
        stddev_samp(0.975 * market_ret + 0.025 * ret) AS portfolio_volatility
    FROM observed JOIN market USING (month_start)
    GROUP BY asset
)
SELECT
    asset,
    round_even(100 * mean, 2) AS mean_pct,
    round_even(100 * volatility, 2) AS volatility_pct,
    round_even(pearson, 4) AS correlation,
    round_even(slope, 2) AS beta,
    round_even(100 * portfolio_mean, 2) AS portfolio_mean_pct,
    round_even(100 * portfolio_volatility, 2) AS portfolio_volatility_pct
FROM (SELECT DISTINCT asset FROM asset_returns)
LEFT JOIN alone USING (asset)
LEFT JOIN paired USING (asset)
