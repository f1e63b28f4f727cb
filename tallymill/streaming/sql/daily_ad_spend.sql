SELECT
    feed, report_date, count(*) AS row_count,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
    sum(CASE WHEN feed = 'social' THEN spend ELSE cost_micros * 0.000001 END)::DECIMAL(38, 6) AS cost
FROM (SELECT DISTINCT * FROM ad_reports)
GROUP BY ALL
