SELECT
    s.extraction_date,
    count(*) AS snapshots,
    count(*) - count(s.total_sales) AS null_totals,
    count(*) - count(s.increment_sale) AS unfilled,
    count(*) - count(p.product_id) AS unknown_products,
    count(*) - count(k.product_id) AS without_skus,
    count(*) FILTER (s.total_sales < earlier.total_sales) AS falling_totals
FROM product_stats s
ASOF LEFT JOIN (SELECT * FROM product_stats WHERE total_sales IS NOT NULL) earlier
    ON earlier.product_id = s.product_id AND earlier.extraction_date < s.extraction_date
LEFT JOIN products p ON p.product_id = s.product_id
LEFT JOIN (SELECT DISTINCT product_id, extraction_date FROM sku_stats WHERE edition = 'live') k
    ON k.product_id = s.product_id AND k.extraction_date = s.extraction_date
GROUP BY s.extraction_date
