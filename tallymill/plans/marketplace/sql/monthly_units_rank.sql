WITH owners AS (
    SELECT store_id, brand_id, min(entry.brand_name) AS name
    FROM ${marketplace_coverage}
    WHERE entry.crawled = 'Y' AND entry.decision = 'Include'
    GROUP BY store_id, brand_id
    QUALIFY brand_id = min(brand_id) OVER (PARTITION BY store_id)
),
sales AS (
    SELECT
        store_id, store_type, owners.brand_id, name, date_trunc('month', extraction_date)::DATE AS date, increment_sale
    FROM product_stats
    JOIN products USING (product_id)
    JOIN stores USING (store_id)
    JOIN owners USING (store_id)
),
months AS (
    SELECT
        store_id, store_type, brand_id, replace(min(name), '''', '''''') AS brand, date,
        sum(increment_sale)::BIGINT AS monthly_unit_sold
    FROM (FROM sales UNION ALL SELECT * REPLACE (brand_id::VARCHAR AS store_id, 'all' AS store_type) FROM sales)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN count(*) OVER (PARTITION BY store_id, store_type) > 1
        THEN lag(monthly_rank, 1, monthly_rank) OVER (PARTITION BY store_id, store_type ORDER BY date) - monthly_rank
    END AS monthly_rank_change,
    year(date) || '-' || quarter(date) AS quarter
FROM (
    SELECT
        *,
        (dense_rank() OVER (PARTITION BY date, store_type ORDER BY monthly_unit_sold DESC NULLS FIRST))::INTEGER
            AS monthly_rank
    FROM months
)
