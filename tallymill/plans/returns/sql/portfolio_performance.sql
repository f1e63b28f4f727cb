WITH weights AS (SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS assets FROM ${portfolio_weights}),
monthly AS (
    SELECT portfolio_id, sum(ret * weight_pct) AS pct
    FROM weights JOIN asset_returns USING (asset)
    WHERE isfinite(ret)
    GROUP BY portfolio_id, assets, month_start
    HAVING count(*) = assets
)
SELECT
    portfolio_id, assets AS holdings, count(pct) AS months,
    round_even(avg(pct), 2) AS mean_pct,
    round_even(stddev_samp(pct), 2) AS volatility_pct
FROM (SELECT DISTINCT portfolio_id, assets FROM weights)
LEFT JOIN monthly USING (portfolio_id)
GROUP BY ALL
