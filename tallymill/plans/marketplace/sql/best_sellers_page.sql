SELECT row_number() OVER (ORDER BY units DESC NULLS LAST, product_id) AS position, product_id, product_name, units
FROM (SELECT product_id, sum(increment_sale)::BIGINT AS units FROM product_stats GROUP BY product_id)
LEFT JOIN products USING (product_id)
ORDER BY position
LIMIT 50 OFFSET 50
