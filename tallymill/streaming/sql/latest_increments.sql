SELECT
    product_id, extraction_date, total_sales,
    lag(extraction_date) OVER history AS previous_date,
    total_sales - lag(total_sales) OVER history AS sales_delta
FROM product_stats
WHERE extraction_date <> DATE '2022-05-01' AND total_sales IS NOT NULL
WINDOW history AS (PARTITION BY product_id ORDER BY extraction_date)
QUALIFY lead(extraction_date) OVER history IS NULL
