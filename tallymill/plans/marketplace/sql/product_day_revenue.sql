SELECT
    product_id, extraction_date, store_id, store_type, brand_id, category, subcategory AS sub_category,
    weighted_price, increment_sale AS units, weighted_price * increment_sale AS revenue
FROM (
    SELECT
        product_id, extraction_date, sum(adjusted_discounted_price::DECIMAL(38, 4) * adjusted_ratio) AS weighted_price
    FROM sku_stats
    WHERE edition = 'live'
    GROUP BY ALL
)
JOIN product_stats USING (product_id, extraction_date)
JOIN products USING (product_id)
JOIN stores USING (store_id)
JOIN brands USING (brand_id)
WHERE category IS NOT NULL AND include_flag = 'Y'
