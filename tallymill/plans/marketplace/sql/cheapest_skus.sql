SELECT *, count(*) OVER (PARTITION BY product_id, extraction_date) AS tied_skus
FROM (
    SELECT DISTINCT product_id, extraction_date, sku_id, adjusted_discounted_price AS price
    FROM sku_stats
    WHERE edition = 'live'
    QUALIFY adjusted_discounted_price = min(adjusted_discounted_price) OVER (PARTITION BY product_id, extraction_date)
)
