WITH observed AS (SELECT * FROM asset_returns WHERE isfinite(ret)),
variances AS (SELECT asset, var_samp(ret) AS variance FROM observed GROUP BY asset HAVING min(ret) < max(ret))
SELECT
    a.asset,
    b.asset AS benchmark,
    count(*) AS months,
    covar_samp(a.ret, b.ret) AS covariance,
    CASE WHEN min(a.ret) < max(a.ret) AND min(b.ret) < max(b.ret) THEN corr(a.ret, b.ret) END AS correlation,
    covariance / any_value(variance) AS beta
FROM observed a
JOIN observed b USING (month_start)
LEFT JOIN variances v ON v.asset = b.asset
WHERE b.asset IN ('IDX_BROAD', 'IDX_TECH', 'IDX_BOND')
GROUP BY 1, 2
HAVING count(*) >= 2
