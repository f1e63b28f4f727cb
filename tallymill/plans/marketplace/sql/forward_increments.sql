WITH candidates AS ${candidate_snapshots},
booked AS (
    SELECT
        newer.product_id,
        newer.extraction_date,
        CASE
            WHEN newer.subcategory = 'Coupon' THEN 0
            WHEN newer.snapshots > 1 THEN newer.sales - coalesce(older.sales, 0)
            WHEN newer.subcategory IS NULL THEN newer.sales
            ELSE 0
        END AS increment_sale,
        coalesce(newer.reviews - older.reviews, 0) AS increment_reviews,
        coalesce(newer.favorites - older.favorites, 0) AS increment_favorites,
        CASE
            WHEN newer.subcategory = 'Coupon' THEN 4
            WHEN newer.snapshots > 1 OR newer.subcategory IS NULL THEN 0
            ELSE 10
        END AS adjust_sales_rule_id,
        DATE '2022-09-06' AS update_date
    FROM candidates newer
    JOIN product_stats s ON s.product_id = newer.product_id AND s.extraction_date = newer.extraction_date
    LEFT JOIN candidates older ON older.product_id = newer.product_id AND older.age = 2
    WHERE newer.age = 1 AND s.increment_sale IS NULL
)
SELECT * FROM booked
UNION ALL BY NAME
SELECT product_id, extraction_date, COLUMNS('increment_'), adjust_sales_rule_id, update_date
FROM product_stats ANTI JOIN booked USING (product_id, extraction_date)
