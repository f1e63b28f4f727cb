SELECT
    d.id AS deal_id, l.id AS lead_id, d.created_time, c.channel,
    coalesce(d.stage = 'Contract Signed-توقيع العقد', false) AS is_customer
FROM crm_deals d
LEFT JOIN crm_leads l ON l.converted_detail_deal = d.id::VARCHAR
LEFT JOIN ${lead_channels} c ON c.id = l.id
