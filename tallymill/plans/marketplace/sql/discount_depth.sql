SELECT
    category, extraction_date,
    count(*) AS readings,
    count(*) FILTER (depth > 0) AS discounted,
    count(*) FILTER (inventory = 0) AS sold_out,
    avg(depth) FILTER (depth > 0) AS mean_depth,
    median(depth) FILTER (depth > 0) AS median_depth
FROM (
    SELECT *, (price::DECIMAL(38, 4) - adjusted_discounted_price) / price AS depth
    FROM sku_stats
    WHERE edition = 'live' AND price > 0 AND adjusted_discounted_price IS NOT NULL
)
JOIN products USING (product_id)
GROUP BY ALL
