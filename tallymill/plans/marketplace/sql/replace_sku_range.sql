SELECT * EXCLUDE (edition)
FROM sku_stats
WHERE edition = CASE WHEN extraction_date BETWEEN DATE '2021-07-01' AND DATE '2022-08-19' THEN 'fixed' ELSE 'live' END
