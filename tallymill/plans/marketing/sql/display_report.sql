SELECT
    year, month, impressions, clicks, ctr_2 AS ctr, budget_2 AS budget, cpc_2 AS cpc,
    leads, conv_2 AS conv, cpl_2 AS cpl
FROM ${monthly_channel_measures}
WHERE source_or_campaign = 'GDN'
