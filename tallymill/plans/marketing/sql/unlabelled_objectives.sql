SELECT DISTINCT objective
FROM ad_reports
WHERE feed = 'social' AND NOT regexp_matches(campaign_name, 'Facebook|Instagram')
