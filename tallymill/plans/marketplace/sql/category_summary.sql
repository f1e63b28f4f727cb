SELECT
    brand_name AS brand, brand_id, category, sub_category, date_trunc('month', extraction_date)::DATE AS date,
    count(DISTINCT product_id) AS no_of_listings, sum(units)::BIGINT AS units_sold, sum(revenue) AS revenue,
    store_id, store_type
FROM ${product_day_revenue}
JOIN brands USING (brand_id)
GROUP BY ALL
