SELECT
    year(created_time)::INTEGER AS year,
    month(created_time)::INTEGER AS month,
    monthly_channel AS source_or_campaign,
    count(*) AS lead_count,
    count(*) FILTER (lead_status = 'Junk Lead') AS junk_lead_count,
    count(*) FILTER (lead_status = 'Duplicated') AS duplicated_lead_count
FROM crm_leads
JOIN ${lead_channels} USING (id)
GROUP BY ALL
