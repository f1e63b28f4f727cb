WITH shares AS (
    SELECT
        *,
        sum(revenue) OVER (PARTITION BY category, month) AS category_revenue,
        revenue / nullif(category_revenue, 0) AS share
    FROM (
        SELECT category, date_trunc('month', extraction_date)::DATE AS month, brand_id, sum(revenue) AS revenue
        FROM ${product_day_revenue}
        WHERE revenue IS NOT NULL
        GROUP BY ALL
    )
)
SELECT this.*, earlier.share AS previous_share
FROM shares this
LEFT JOIN shares earlier
    ON earlier.category = this.category AND earlier.brand_id = this.brand_id
    AND earlier.month + INTERVAL 1 MONTH = this.month
