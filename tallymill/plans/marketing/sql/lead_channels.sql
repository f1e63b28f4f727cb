WITH texts AS (
    SELECT id, coalesce(lead_source, custom_campaign) AS source_text FROM crm_leads
),
rules(priority, channel, pattern, monthly_pattern) AS (
    VALUES
        (1, 'Instagram', '[Ii]nstagram', NULL),
        (2, 'Facebook', '[Ff]acebook', NULL),
        (3, 'Snapchat', '[Ss]napchat', 'Snapchat'),
        (4, 'Discovery', 'Discovery', NULL),
        (5, 'Performance Max', '(?s)Performance.Max', NULL),
        (6, 'Youtube', 'You[Tt]ube', NULL),
        (7, 'GDN', 'GDN|Display', NULL),
        (8, 'Search Ads', '[Ss]earch', NULL)
),
matched AS (
    SELECT
        source_text,
        arg_min(channel, priority) AS channel,
        arg_min(channel, priority) FILTER (regexp_matches(source_text, coalesce(monthly_pattern, pattern)))
            AS monthly_channel
    FROM (SELECT DISTINCT source_text FROM texts)
    JOIN rules ON regexp_matches(source_text, pattern)
    GROUP BY source_text
)
SELECT
    id, source_text, channel, monthly_channel,
    CASE WHEN channel IN ('Instagram', 'Facebook') THEN 'Facebook & Instagram' ELSE channel END AS daily_channel
FROM texts
LEFT JOIN matched USING (source_text)
