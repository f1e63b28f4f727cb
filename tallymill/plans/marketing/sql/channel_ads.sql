-- Each ad row once per paid channel that it belongs to, with its cost in millionths.
WITH ads AS (
    SELECT *, CASE WHEN feed = 'social' THEN (spend::DECIMAL(38, 4) * 1000000)::HUGEINT ELSE cost_micros END AS micros
    FROM ad_reports
)
SELECT 'Performance Max' AS campaign, * FROM ads
WHERE feed = 'campaign' AND contains(campaign_name, 'Leads-Performance Max')
UNION ALL
SELECT 'GDN', * FROM ads WHERE feed = 'campaign' AND regexp_matches(campaign_name, '(?s)Display.Network')
UNION ALL
SELECT 'Youtube', * FROM ads WHERE feed = 'video'
UNION ALL
SELECT 'Search Ads', * FROM ads WHERE feed = 'account' AND ad_network_type IN ('SEARCH', 'SEARCH_PARTNERS')
UNION ALL
SELECT 'Discovery', * FROM ads WHERE feed = 'ad_group' AND contains(campaign_name, 'Discovery')
UNION ALL
SELECT 'Facebook & Instagram', * FROM ads WHERE feed = 'social' AND objective IN ('CONVERSIONS', 'LEAD_GENERATION')
