WITH months AS (
    SELECT
        product_id, replace(s.brand, '''', '''''') AS brand, s.brand_id,
        date_trunc('month', extraction_date)::DATE AS date,
        sum(revenue) AS revenue, sum(units)::BIGINT AS units, category AS own_category
    FROM ${product_day_revenue}
    JOIN stores s USING (store_id)
    WHERE extraction_date < DATE '2022-09-01'
    GROUP BY ALL
)
SELECT
    months.* EXCLUDE (own_category),
    (
        dense_rank() OVER (
            PARTITION BY date, type, CASE WHEN NOT overall THEN own_category END
            ORDER BY CASE WHEN type = 'units' THEN units ELSE revenue END DESC NULLS FIRST
        )
    )::INTEGER AS rank,
    CASE WHEN overall THEN 'all' ELSE own_category END AS category,
    type
FROM months, (VALUES ('revenue', true), ('revenue', false), ('units', true), ('units', false)) boards(type, overall)
QUALIFY rank <= 50
