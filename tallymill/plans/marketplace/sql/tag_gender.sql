SELECT
    product_id,
    CASE
        WHEN regexp_matches(texts, '婴儿|儿童|幼儿') THEN 'Baby'
        WHEN contains(texts, '男女') OR regexp_matches(product_details, '情侣|中性|通用') THEN 'Neutral'
        WHEN contains(texts, '女') THEN 'Female'
        WHEN contains(texts, '男') THEN 'Male'
        ELSE 'Unknown'
    END AS gender
FROM (SELECT *, concat_ws(' ', product_name, product_details) AS texts FROM products)
