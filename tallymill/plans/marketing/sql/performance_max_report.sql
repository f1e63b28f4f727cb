SELECT
    source_or_campaign AS campaign, year, month, impressions, clicks,
    ctr_2 AS ctr, budget_2 AS budget, cpc_2 AS cpc,
    leads, deal_count AS deals, customer_count AS customers, junk_lead_count AS junk_leads,
    leads - junk_lead_count - duplicated_lead_count AS mql,
    conv_2 AS conv, cpl_2 AS cpl
FROM ${monthly_channel_measures}
JOIN ${monthly_crm_funnel} USING (source_or_campaign, year, month)
WHERE source_or_campaign = 'Performance Max'
