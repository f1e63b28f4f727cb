SELECT
    source_text,
    count(*) AS leads,
    count(*) FILTER (
        regexp_matches(
            custom_campaign,
            '(?s)[Ii]nstagram|[Ff]acebook|[Ss]napchat|Discovery|Performance.Max|You[Tt]ube|GDN|Display|[Ss]earch'
        )
    ) AS recoverable,
    leads / (SELECT count(*) FROM crm_leads) AS share
FROM crm_leads
JOIN ${lead_channels} USING (id)
WHERE channel IS NULL
GROUP BY source_text
