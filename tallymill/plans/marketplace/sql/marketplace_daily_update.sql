-- The first delivery into an empty folder, which adds every row of the summary.
WITH readings AS (SELECT *, 'live' AS edition FROM ${replace_sku_range}),
filled AS ${forward_increments}
SELECT
    store_id, category, sub_category, date, 'added' AS change,
    NULL::BIGINT AS listings_before, no_of_listings AS listings_after,
    NULL::BIGINT AS units_before, units_sold AS units_after,
    NULL::DECIMAL(38, 10) AS revenue_before, revenue AS revenue_after
FROM (WITH sku_stats AS (FROM readings), product_stats AS (FROM filled) FROM ${category_summary})
