SELECT
    brand_id,
    date_trunc('month', least(create_date, first_day))::DATE AS launch_month,
    count(*) AS launches,
    count(first_day) AS reviewed,
    avg(create_date - least(create_date, first_day)) AS mean_days_unseen
FROM products
JOIN stores USING (store_id)
LEFT JOIN (SELECT product_id, min(review_date)::DATE AS first_day FROM ${flatten_reviews} GROUP BY ALL)
    USING (product_id)
WHERE create_date IS NOT NULL
GROUP BY ALL
