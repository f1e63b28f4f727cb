SELECT DISTINCT ON (product_id, review_id) *
FROM ${flatten_reviews}
WHERE review_id IS NOT NULL
ORDER BY response_id DESC, position DESC
