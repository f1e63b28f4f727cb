WITH grown AS (
    SELECT asset, month_start, product(1 + greatest(ret, -1)) OVER (PARTITION BY asset ORDER BY month_start) AS worth
    FROM asset_returns
    WHERE isfinite(ret)
)
SELECT
    asset, count(*) AS months,
    arg_max(worth, month_start) - 1 AS total_return,
    max(1 - worth / greatest(peak, 1)) AS max_drawdown
FROM (SELECT *, max(worth) OVER (PARTITION BY asset ORDER BY month_start) AS peak FROM grown)
GROUP BY asset
