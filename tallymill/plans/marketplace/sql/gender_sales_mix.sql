SELECT
    quarter,
    CASE grouping(category, gender)
        WHEN 0 THEN 'detail' WHEN 1 THEN 'category' WHEN 2 THEN 'gender' ELSE 'total'
    END AS level,
    category, gender,
    count(DISTINCT product_id) AS listings,
    sum(increment_sale)::BIGINT AS units,
    sum(weighted_adjusted_discounted_price::DECIMAL(38, 4) * increment_sale) AS revenue
FROM (
    SELECT s.*, year(extraction_date) || '-' || quarter(extraction_date) AS quarter, p.category, t.gender
    FROM product_stats s
    JOIN products p USING (product_id)
    JOIN ${tag_gender} t USING (product_id)
)
GROUP BY quarter, CUBE (category, gender)
