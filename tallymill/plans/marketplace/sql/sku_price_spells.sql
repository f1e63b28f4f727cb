WITH days AS (
    SELECT product_id, sku_id, extraction_date, min(adjusted_discounted_price) AS price
    FROM sku_stats
    WHERE edition = 'live' AND adjusted_discounted_price IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY product_id, sku_id ORDER BY extraction_date)
            - row_number() OVER (PARTITION BY product_id, sku_id, price ORDER BY extraction_date) AS spell
    FROM days
)
SELECT
    product_id, sku_id,
    min(extraction_date) AS valid_from,
    lead(min(extraction_date)) OVER (PARTITION BY product_id, sku_id ORDER BY min(extraction_date)) AS valid_to,
    max(extraction_date) AS last_seen,
    price,
    count(*) AS days_seen
FROM numbered
GROUP BY product_id, sku_id, price, spell
