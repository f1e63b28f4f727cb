SELECT
    k.*,
    lead_count AS leads, deal_count AS deals, customer_count AS customers, junk_lead_count AS junk_leads,
    lead_count - junk_lead_count - duplicated_lead_count AS mql,
    CASE
        WHEN campaign = 'Facebook & Instagram' THEN 100 * lead_count / nullif(clicks, 0)
        ELSE round((100000 * lead_count // nullif(clicks, 0)) * 0.001, 2)
    END AS conv,
    CASE
        WHEN campaign = 'Facebook & Instagram' THEN budget / lead_count
        ELSE round(((budget * 1000)::BIGINT // lead_count) * 0.001, 2)
    END AS cpl
FROM ${daily_ad_kpis} k
JOIN ${daily_crm_funnel} f ON f.date = k.date AND f.source_or_campaign = k.campaign
