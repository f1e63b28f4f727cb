WITH labelled AS ${lead_channels},
events AS (
    SELECT
        created_time::DATE AS day, daily_channel AS channel, 'lead' AS kind,
        coalesce(lead_status NOT IN ('Junk Lead', 'Duplicated'), true) AS is_good
    FROM crm_leads JOIN labelled USING (id)
    UNION ALL BY NAME
    SELECT d.created_time::DATE AS day, l.daily_channel AS channel, 'deal' AS kind, is_customer AS is_good
    FROM ${deal_channels} d LEFT JOIN labelled l ON l.id = d.lead_id
    UNION ALL BY NAME
    SELECT report_date AS day, campaign AS channel, micros FROM ${channel_ads}
)
SELECT
    date_trunc('month', day)::DATE AS month,
    coalesce(channel, 'Unattributed') AS channel,
    coalesce(sum(micros), 0)::DECIMAL(38, 0) * 0.000001 AS cost,
    count(*) FILTER (kind = 'lead') AS leads,
    count(*) FILTER (kind = 'lead' AND is_good) AS mql,
    count(*) FILTER (kind = 'deal') AS deals,
    count(*) FILTER (kind = 'deal' AND is_good) AS customers,
    cost / nullif(leads, 0) AS cost_per_lead,
    cost / nullif(customers, 0) AS cost_per_customer
FROM events
WHERE day IS NOT NULL
GROUP BY 1, 2
