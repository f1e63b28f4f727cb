SELECT
    span.*, s.total_sales, s.avg_price,
    CASE
        WHEN last_seen < max(last_seen) OVER () THEN 'delisted'
        WHEN snapshots = 1 THEN 'new'
        ELSE 'continuing'
    END AS state
FROM (
    SELECT product_id, min(extraction_date) AS first_seen, max(extraction_date) AS last_seen, count(*) AS snapshots
    FROM product_stats
    GROUP BY product_id
) span
JOIN product_stats s ON s.product_id = span.product_id AND s.extraction_date = span.last_seen
