WITH best AS ${best_readings},
live AS (SELECT * EXCLUDE (edition, readings) FROM best WHERE edition = 'live'),
fixed AS (SELECT * EXCLUDE (edition, readings) FROM best WHERE edition = 'fixed')
SELECT
    live.* REPLACE (
        fixed.promotion_price AS promotion_price, fixed.adjusted_discounted_price AS adjusted_discounted_price
    ),
    'updated' AS action
FROM live JOIN fixed USING (product_id, sku_id, extraction_date)
UNION ALL
SELECT *, 'kept' FROM live ANTI JOIN fixed USING (product_id, sku_id, extraction_date)
UNION ALL
SELECT *, 'inserted' FROM fixed ANTI JOIN live USING (product_id, sku_id, extraction_date)
