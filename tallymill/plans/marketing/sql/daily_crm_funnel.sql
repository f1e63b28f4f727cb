WITH with_junk AS (SELECT * FROM ${daily_lead_counts} WHERE junk_lead_count > 0),
deals AS (
    SELECT created_time::DATE AS date, channel, count(*) AS deal_count, count(*) FILTER (is_customer) AS customers
    FROM ${deal_channels}
    GROUP BY ALL
)
SELECT
    date, channel AS source_or_campaign, lead_count, junk_lead_count,
    nullif(duplicated_lead_count, 0) AS duplicated_lead_count,
    deal_count,
    nullif(customers, 0) AS customer_count
FROM with_junk
LEFT JOIN deals USING (date, channel)
WHERE date IS NOT NULL AND channel IS NOT NULL
UNION ALL BY NAME
SELECT junk_lead_count FROM with_junk WHERE date IS NULL OR channel IS NULL
