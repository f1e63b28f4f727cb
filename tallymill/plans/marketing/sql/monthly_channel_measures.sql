-- Every monthly measure of the paid channels, unrounded and (suffix _2) to two places.
WITH spend AS (
    SELECT
        replace(campaign, ' & Instagram', '') AS source_or_campaign,
        year(CASE WHEN feed = 'social' THEN date_start ELSE report_date END)::INTEGER AS year,
        month(CASE WHEN feed = 'social' THEN date_start ELSE report_date END)::INTEGER AS month,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks, sum(micros) AS micros
    FROM ${channel_ads}
    GROUP BY ALL
)
SELECT
    source_or_campaign, year, month, impressions, clicks, lead_count AS leads,
    100 * clicks / nullif(impressions, 0) AS ctr,
    round((100000 * clicks // nullif(impressions, 0)) * 0.001, 2)::DOUBLE AS ctr_2,
    micros / 1000000 AS budget,
    round((micros // 1000)::BIGINT * 0.001, 2)::DOUBLE AS budget_2,
    budget / nullif(clicks, 0) AS cpc,
    round((micros // nullif(1000 * clicks, 0))::BIGINT * 0.001, 2)::DOUBLE AS cpc_2,
    100 * lead_count / nullif(clicks, 0) AS conv,
    round((100000 * lead_count // nullif(clicks, 0)) * 0.001, 2)::DOUBLE AS conv_2,
    round(((budget_2 * 1000)::BIGINT // lead_count) * 0.001, 2)::DOUBLE AS cpl_2
FROM spend
JOIN ${monthly_lead_counts} USING (source_or_campaign, year, month)
