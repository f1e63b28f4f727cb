WITH months AS (SELECT *, year(date) || '-' || quarter(date) AS quarter FROM ${corrected_monthly_revenue_rank}),
ranked AS (
    SELECT
        *,
        (dense_rank() OVER (PARTITION BY store_type, type, quarter ORDER BY total DESC NULLS LAST))::INTEGER AS place
    FROM (SELECT brand_id, store_type, type, quarter, sum(revenue) AS total FROM months GROUP BY ALL)
),
quarters AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY brand_id, store_type, type) > 1 AS comparable,
        CASE WHEN comparable THEN lag(place, 1, place) OVER series END AS previous_place,
        CASE WHEN comparable THEN lag(total, 1, total) OVER series END AS previous_total
    FROM ranked
    WINDOW series AS (PARTITION BY brand_id, store_type, type ORDER BY quarter)
)
SELECT
    m.* EXCLUDE (quarter),
    total AS quarterly_revenue,
    place AS quarterly_rank,
    previous_place - place AS quarterly_rank_change,
    (total - previous_total) / nullif(previous_total, 0) AS quarterly_revenue_growth,
    m.quarter
FROM months m
LEFT JOIN quarters q
    ON q.brand_id = m.brand_id AND q.store_type = m.store_type AND q.type = m.type AND q.quarter = m.quarter
    AND m.brand IS NOT NULL
