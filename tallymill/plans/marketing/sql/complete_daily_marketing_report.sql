WITH deals AS (
    SELECT created_time::DATE AS date, daily_channel AS campaign, count(*) AS deals, count_if(is_customer) AS customers
    FROM ${deal_channels} JOIN ${lead_channels} ON id = lead_id
    GROUP BY ALL
)
SELECT
    k.*,
    coalesce(lead_count, 0) AS leads,
    coalesce(d.deals, 0) AS deals,
    coalesce(d.customers, 0)::BIGINT AS customers,
    coalesce(junk_lead_count, 0) AS junk_leads,
    coalesce(lead_count - junk_lead_count - duplicated_lead_count, 0) AS mql,
    CASE
        WHEN k.campaign = 'Facebook & Instagram' THEN 100 * leads / nullif(clicks, 0)
        ELSE round((100000 * leads // nullif(clicks, 0)) * 0.001, 2)
    END AS conv,
    CASE
        WHEN k.campaign = 'Facebook & Instagram' THEN budget / lead_count
        ELSE round(((budget * 1000)::BIGINT // lead_count) * 0.001, 2)
    END AS cpl
FROM ${daily_ad_kpis} k
LEFT JOIN ${daily_lead_counts} l ON l.date = k.date AND l.channel = k.campaign
LEFT JOIN deals d ON d.date = k.date AND d.campaign = k.campaign
