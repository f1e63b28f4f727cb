SELECT DISTINCT ON (product_id)
    review_id, product_id, sku_id, review_body, review_read_count, review_comment_count, review_reply_body,
    sku_map, user_id, user_name, user_uploaded_image, user_stars, repeat_buyer, review_date,
    TIMESTAMP '2022-09-06' AS create_date,
    TIMESTAMP '2022-09-06' AS update_date,
    TIMESTAMP '2022-09-06' AS created_at,
    user_stars AS user_star,
    like_count
FROM ${flatten_reviews}
WHERE page_num IS NOT NULL
ORDER BY feedback_date NULLS LAST, position DESC, response_id
