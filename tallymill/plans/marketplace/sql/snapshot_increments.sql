WITH candidates AS ${candidate_snapshots}
SELECT
    older.product_id,
    older.extraction_date,
    older.sales - coalesce(newer.sales, 0) AS increment_sale,
    coalesce(older.reviews - newer.reviews, 0) AS increment_reviews,
    coalesce(older.favorites - newer.favorites, 0) AS increment_favorites,
    0::BIGINT AS adjust_sales_rule_id
FROM candidates older
JOIN candidates newer ON newer.product_id = older.product_id AND newer.age = 1 AND older.age = 2
UNION ALL
SELECT
    product_id, extraction_date,
    CASE WHEN subcategory IS NULL THEN sales ELSE 0 END, 0, 0,
    CASE WHEN subcategory IS NULL THEN 0 WHEN subcategory = 'Coupon' THEN 4 ELSE 10 END
FROM candidates
WHERE snapshots = 1
