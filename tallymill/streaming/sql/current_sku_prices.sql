SELECT DISTINCT ON (product_id, sku_id)
    product_id, sku_id, extraction_date, created_at, discounted_price, price, inventory
FROM sku_stats
WHERE edition = 'live'
ORDER BY
    extraction_date DESC, created_at DESC NULLS LAST, discounted_price DESC NULLS LAST,
    price DESC NULLS LAST, inventory DESC NULLS LAST
