WITH fixed AS (
    SELECT * EXCLUDE (edition)
    FROM ${edition_prices}
    WHERE edition = 'fixed' AND extraction_date BETWEEN DATE '2021-07-01' AND DATE '2022-08-19'
)
SELECT * FROM fixed SEMI JOIN product_stats USING (product_id, extraction_date)
UNION ALL BY NAME
SELECT product_id, extraction_date, COLUMNS('price')
FROM product_stats ANTI JOIN fixed USING (product_id, extraction_date)
