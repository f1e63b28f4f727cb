-- Quotients are cut off after three places by integer division, so that rounding to two is exact.
SELECT
    campaign, date, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
    CASE
        WHEN is_social THEN 100 * clicks / nullif(impressions, 0)
        ELSE round((100000 * clicks // nullif(impressions, 0))::BIGINT * 0.001, 2)
    END AS ctr,
    CASE WHEN is_social THEN micros / 1000000 ELSE round((micros // 1000)::BIGINT * 0.001, 2) END AS budget,
    CASE
        WHEN is_social THEN micros / 1000000 / nullif(clicks, 0)
        ELSE round((micros // nullif(1000 * clicks, 0))::BIGINT * 0.001, 2)
    END AS cpc
FROM (
    SELECT
        campaign, campaign = 'Facebook & Instagram' AS is_social, report_date AS date,
        sum(impressions) AS impressions, sum(clicks) AS clicks, sum(micros) AS micros
    FROM ${channel_ads}
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
