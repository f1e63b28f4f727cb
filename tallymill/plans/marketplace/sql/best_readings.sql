-- The reading that counts for each edition, SKU and day.
SELECT
    edition, product_id, sku_id, extraction_date,
    price, discounted_price, promotion_price, adjusted_discounted_price, inventory, created_at,
    count(*) OVER (PARTITION BY edition, product_id, sku_id, extraction_date) AS readings
FROM sku_stats
QUALIFY row_number() OVER (
    PARTITION BY edition, product_id, sku_id, extraction_date
    ORDER BY
        created_at DESC NULLS LAST, discounted_price DESC NULLS LAST, price DESC NULLS LAST,
        promotion_price DESC NULLS LAST, adjusted_discounted_price DESC NULLS LAST, inventory DESC NULLS LAST
) = 1
