SELECT
    date_trunc('month', l.created_time)::DATE AS cohort_month,
    c.channel,
    count(*) AS leads,
    count(d.deal_id) AS converted,
    count(*) FILTER (d.is_customer) AS customers,
    converted / leads AS conversion_rate,
    median(d.created_time::DATE - l.created_time::DATE) AS median_days
FROM crm_leads l
JOIN ${lead_channels} c USING (id)
LEFT JOIN ${deal_channels} d ON d.lead_id = l.id
WHERE l.created_time IS NOT NULL
GROUP BY 1, 2
