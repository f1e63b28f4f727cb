SELECT
    year(date_start)::INTEGER AS year, month(date_start)::INTEGER AS month,
    sum(impressions)::BIGINT AS impressions, sum(spend) AS spend
FROM ad_reports
WHERE feed = 'social' AND objective IN ('CONVERSIONS', 'LEAD_GENERATION')
GROUP BY ALL
ORDER BY year DESC NULLS FIRST, month
