SELECT
    campaign,
    count(*) AS days,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) ^ 2 END AS r_squared
FROM (
    SELECT campaign, budget AS x, coalesce(lead_count, 0) AS y
    FROM ${daily_ad_kpis} k
    LEFT JOIN ${daily_lead_counts} l ON l.date = k.date AND l.channel = k.campaign
    WHERE budget IS NOT NULL
)
GROUP BY campaign
