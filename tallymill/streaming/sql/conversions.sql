SELECT d.lead_id, d.deal_id, d.channel, l.created_time AS lead_time, d.created_time AS deal_time
FROM ${deal_channels} d
JOIN crm_leads l ON l.id = d.lead_id
