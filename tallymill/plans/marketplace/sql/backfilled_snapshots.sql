SELECT *
FROM (SELECT COLUMNS(lambda name: name NOT LIKE '%price') FROM product_stats)
JOIN ${price_backfill} USING (product_id, extraction_date)
