WITH with_junk AS (SELECT * FROM ${monthly_lead_counts} WHERE junk_lead_count > 0)
SELECT
    year, month, source_or_campaign, lead_count, junk_lead_count,
    nullif(duplicated_lead_count, 0) AS duplicated_lead_count,
    deal_count,
    nullif(customer_count, 0) AS customer_count
FROM with_junk
LEFT JOIN ${monthly_deal_counts} USING (year, month, source_or_campaign)
WHERE month IS NOT NULL AND source_or_campaign IS NOT NULL
UNION ALL BY NAME
SELECT junk_lead_count FROM with_junk WHERE month IS NULL OR source_or_campaign IS NULL
