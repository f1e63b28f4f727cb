SELECT *
FROM ${first_reviews}
WHERE product_id IN (SELECT product_id FROM products WHERE review_crawled IN ('0', 'fail', 'in_progress'))
