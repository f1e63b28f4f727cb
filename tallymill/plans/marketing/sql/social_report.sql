SELECT year, month, impressions, clicks, ctr, budget, cpc, leads, conv, budget / leads AS cpl
FROM ${monthly_channel_measures}
WHERE source_or_campaign = 'Facebook'
