SELECT
    year(created_time)::INTEGER AS year,
    month(created_time)::INTEGER AS month,
    channel AS source_or_campaign,
    count(*) AS deal_count,
    count(*) FILTER (is_customer) AS customer_count
FROM ${deal_channels}
GROUP BY ALL
