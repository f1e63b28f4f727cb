WITH campaigns AS (
    SELECT
        feed, date_trunc('month', report_date)::DATE AS month, campaign_name,
        sum(CASE WHEN feed = 'social' THEN spend ELSE cost_micros * 0.000001 END)::DECIMAL(38, 6) AS cost
    FROM ad_reports
    GROUP BY ALL
)
SELECT
    *,
    (dense_rank() OVER (PARTITION BY feed, month ORDER BY cost DESC))::INTEGER AS rank,
    cost / nullif(sum(cost) OVER (PARTITION BY feed, month), 0) AS share
FROM campaigns
WHERE month IS NOT NULL AND campaign_name IS NOT NULL AND cost IS NOT NULL
QUALIFY rank <= 10
