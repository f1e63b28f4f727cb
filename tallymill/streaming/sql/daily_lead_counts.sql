SELECT
    created_time::DATE AS date,
    daily_channel AS channel,
    count(*) AS lead_count,
    count(*) FILTER (lead_status = 'Junk Lead') AS junk_lead_count,
    count(*) FILTER (lead_status = 'Duplicated') AS duplicated_lead_count
FROM crm_leads
JOIN ${lead_channels} USING (id)
GROUP BY 1, 2
