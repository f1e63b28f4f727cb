WITH totals AS (
    SELECT
        brand_name AS brand,
        CASE WHEN grouping(channel_type) = 1 THEN 'all_brand' ELSE channel_type END AS store_type,
        brand_id, date, type,
        sum(CASE WHEN type = 'Original' THEN revenue_ori ELSE revenue_dis END) AS exact
    FROM (SELECT *, date_trunc('month', extraction_date)::DATE AS date FROM ${store_day_revenue}),
        (VALUES ('Original'), ('Discount')) bases(type)
    WHERE include_flag = 'Y'
    GROUP BY brand_id, brand_name, date, type, ROLLUP (channel_type)
),
ranked AS (
    SELECT
        *,
        (dense_rank() OVER (PARTITION BY date, store_type, type ORDER BY exact DESC NULLS LAST))::INTEGER AS rank,
        CASE
            WHEN count(*) OVER (PARTITION BY brand_id, store_type, type) > 1
            THEN lag(date, 1, date) OVER (PARTITION BY brand_id, store_type, type ORDER BY date)
        END AS previous_date
    FROM totals
)
SELECT
    m.brand, m.store_type, m.brand_id, m.date,
    CASE WHEN m.type = 'Discount' THEN round(m.exact, 2)::DECIMAL(38, 4) ELSE m.exact END AS revenue,
    m.rank, m.type,
    same.rank - m.rank AS rank_change,
    CASE
        WHEN m.type = 'Discount' THEN (m.exact - same.exact) / nullif(same.exact, 0)
        ELSE round(
            (((m.exact - same.exact) * 10000000)::HUGEINT // nullif((same.exact * 10000)::HUGEINT, 0))::DECIMAL(38, 0)
                * 0.001,
            2
        )
    END AS revenue_growth
FROM ranked m
LEFT JOIN ranked same
    ON same.brand_id = m.brand_id AND same.store_type IS NOT DISTINCT FROM m.store_type
    AND same.date = m.previous_date AND same.type = m.type
