WITH summed AS (
    SELECT
        *,
        CASE
            WHEN store_type IS NOT NULL THEN sum(monthly_unit_sold) OVER (PARTITION BY store_id, store_type, quarter)
        END::BIGINT AS quarterly_unit_sold
    FROM ${monthly_units_rank}
),
ranked AS (
    SELECT
        *,
        (dense_rank() OVER (PARTITION BY store_type, quarter ORDER BY quarterly_unit_sold DESC NULLS FIRST))::INTEGER
            AS quarterly_rank
    FROM summed
)
SELECT
    *,
    CASE
        WHEN count(*) OVER (PARTITION BY store_id, store_type) > 1
        THEN coalesce(lag(quarterly_rank) OVER (PARTITION BY store_id, store_type ORDER BY date) - quarterly_rank, 0)
    END AS quarterly_rank_change
FROM ranked
