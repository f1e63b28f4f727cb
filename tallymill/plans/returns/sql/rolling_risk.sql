SELECT
    a.asset,
    a.month_start,
    100 * avg(a.ret) OVER span AS mean_pct,
    100 * stddev_samp(a.ret) OVER span AS volatility_pct,
    CASE
        WHEN min(b.ret) OVER span < max(b.ret) OVER span
        THEN covar_samp(a.ret, b.ret) OVER span / var_samp(b.ret) OVER span
    END AS beta
FROM asset_returns a
JOIN asset_returns b ON b.month_start = a.month_start AND b.asset = 'IDX_BROAD'
WHERE isfinite(a.ret) AND isfinite(b.ret)
WINDOW span AS (PARTITION BY a.asset ORDER BY a.month_start ROWS 11 PRECEDING)
QUALIFY count(*) OVER span = 12
