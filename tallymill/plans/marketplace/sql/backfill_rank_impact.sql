WITH stored AS ${monthly_revenue_rank},
backfilled AS ${backfilled_snapshots},
repaired AS (WITH product_stats AS (FROM backfilled) FROM ${monthly_revenue_rank})
SELECT
    brand_id, date,
    stored.revenue AS revenue_before, repaired.revenue AS revenue_after,
    stored.rank AS rank_before, repaired.rank AS rank_after,
    revenue_before IS DISTINCT FROM revenue_after OR rank_before <> rank_after AS changed
FROM stored
JOIN repaired USING (brand_id, date, type, store_type)
WHERE type = 'Discount' AND store_type = 'all_brand'
