SELECT year(date_start)::INTEGER AS year, month(date_start)::INTEGER AS month, sum(impressions)::BIGINT AS impressions
FROM ad_reports
WHERE feed = 'social' AND objective IN ('CONVERSIONS', 'LEAD_GENERATION')
    AND regexp_matches(campaign_name, 'Instagram|IG')
GROUP BY ALL
ORDER BY year DESC NULLS FIRST, month
