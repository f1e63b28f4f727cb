WITH booked AS (
    SELECT i.*, DATE '2022-09-06' AS update_date
    FROM ${snapshot_increments} i
    JOIN product_stats s USING (product_id, extraction_date)
    WHERE s.increment_sale IS NULL
)
SELECT * FROM booked
UNION ALL BY NAME
SELECT product_id, extraction_date, COLUMNS('increment_'), adjust_sales_rule_id, update_date
FROM product_stats ANTI JOIN booked USING (product_id, extraction_date)
