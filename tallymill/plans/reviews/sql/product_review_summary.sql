SELECT
    product_id,
    count(*) AS reviews,
    count(DISTINCT nullif(user_id, '')) AS reviewers,
    count(nullif(review_reply_body, '')) AS replied,
    count(*) FILTER (repeat_buyer = 'true') AS repeat_buyers,
    sum(like_count)::BIGINT AS likes,
    min(review_date) AS first_review,
    max(review_date) AS last_review
FROM ${distinct_reviews}
GROUP BY product_id
