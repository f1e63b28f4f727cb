-- The usable snapshots of the products that await increments, numbered from the newest.
SELECT
    product_id, extraction_date, subcategory,
    total_sales AS sales, total_reviews_review_api AS reviews, favorites,
    row_number() OVER (PARTITION BY product_id ORDER BY extraction_date DESC) AS age,
    count(*) OVER (PARTITION BY product_id) AS snapshots
FROM product_stats
JOIN products USING (product_id)
WHERE extraction_date <> DATE '2022-05-01' AND product_id IN (
    SELECT product_id
    FROM product_stats
    WHERE increment_sale IS NULL AND extraction_date = (SELECT max(extraction_date) FROM product_stats)
)
