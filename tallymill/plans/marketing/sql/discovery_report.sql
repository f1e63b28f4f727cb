SELECT year, month, impressions, clicks, ctr, budget_2 AS budget, cpc_2 AS cpc, leads, conv, budget_2 / leads AS cpl
FROM ${monthly_channel_measures}
WHERE source_or_campaign = 'Discovery'
