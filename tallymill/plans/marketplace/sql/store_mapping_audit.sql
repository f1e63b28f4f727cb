SELECT
    s.store_id,
    count(c.brand_id) AS entries,
    count(DISTINCT c.brand_id) AS brand_count,
    CASE
        WHEN entries = 0 THEN 'unmapped'
        WHEN brand_count > 1 THEN 'shared'
        WHEN min(include_flag) IS DISTINCT FROM 'Y' THEN 'excluded'
        WHEN entries > 1 THEN 'repeated'
        ELSE 'clean'
    END AS state,
    coalesce(any_value(sold), 0)::BIGINT AS units
FROM stores s
LEFT JOIN ${marketplace_coverage} c USING (store_id)
LEFT JOIN (
    SELECT store_id, sum(increment_sale) AS sold FROM product_stats JOIN products USING (product_id) GROUP BY store_id
) USING (store_id)
GROUP BY s.store_id
