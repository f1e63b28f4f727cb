SELECT
    product_id, extraction_date,
    lag(extraction_date) OVER history AS previous_date,
    total_sales - lag(total_sales) OVER history AS sales_delta,
    total_reviews_review_api - lag(total_reviews_review_api) OVER history AS reviews_delta,
    favorites - lag(favorites) OVER history AS favorites_delta
FROM product_stats
WHERE extraction_date <> DATE '2022-05-01'
WINDOW history AS (PARTITION BY product_id ORDER BY extraction_date)
