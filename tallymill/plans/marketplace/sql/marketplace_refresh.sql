-- Each inner WITH puts an updated table in the place of the input of the same name.
WITH repaired_skus AS (SELECT *, 'live' AS edition FROM ${replace_sku_range}),
repriced AS ${backfilled_snapshots},
increments AS (WITH product_stats AS (FROM repriced) FROM ${forward_increments}),
filled AS (
    SELECT repriced.* REPLACE (increments.increment_sale AS increment_sale)
    FROM repriced JOIN increments USING (product_id, extraction_date)
)
FROM (
    WITH sku_stats AS (FROM repaired_skus), product_stats AS (FROM filled)
    SELECT 'category_summary' AS table_name, count(*) AS row_count, sum(revenue) AS total FROM ${category_summary}
    UNION ALL
    SELECT 'hot_product_rank', count(*), sum(revenue) FROM ${hot_product_rank}
    UNION ALL
    SELECT 'revenue_rank', count(*), sum(revenue)::DECIMAL(38, 10) FROM ${revenue_rank}
    UNION ALL
    SELECT 'units_sold_rank', count(*), sum(monthly_unit_sold)::DECIMAL(38, 10) FROM ${units_sold_rank}
)
