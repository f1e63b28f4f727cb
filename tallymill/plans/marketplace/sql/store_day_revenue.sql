SELECT days.*, brand_id, brand_name, include_flag, entry.channel_type AS channel_type
FROM (
    SELECT
        store_id, extraction_date,
        sum(avg_price::DECIMAL(38, 4) * increment_sale) AS revenue_ori,
        sum(weighted_adjusted_discounted_price::DECIMAL(38, 4) * increment_sale) AS revenue_dis
    FROM product_stats
    JOIN products USING (product_id)
    JOIN stores USING (store_id)
    GROUP BY ALL
) days
LEFT JOIN ${marketplace_coverage} USING (store_id)
