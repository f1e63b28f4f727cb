WITH listed AS (
    SELECT
        response_id,
        unnest(range(json_array_length(page, '/rateList')::BIGINT))::INTEGER AS position,
        coalesce(json_extract_string(page, '/rateList/0/auctionNumId'), product_id) AS product_id,
        page_num,
        unnest(json_extract(page, '$.rateList[*]')) AS review
    FROM ${parsed_responses}
    WHERE outcome = 'data'
),
counted AS (
    SELECT
        *,
        [
            coalesce(CASE WHEN regexp_full_match(n, '[+-]?[0-9]+') THEN try_cast(n AS BIGINT) END, 0)
            FOR n IN json_extract_string(
                review, ['/interactInfo/readCount', '/interactInfo/commentCount', '/interactInfo/likeCount']
            )
        ] AS counts
    FROM listed
)
SELECT
    response_id, position, product_id, page_num,
    review ->> 'id' AS review_id,
    coalesce(review ->> 'skuId', '') AS sku_id,
    review ->> 'feedback' AS review_body,
    review ->> 'reply' AS review_reply_body,
    nullif((review -> 'skuMap')::VARCHAR, 'null') AS sku_map,
    coalesce(regexp_extract(review ->> 'headFrameUrl', '(?s)StrV3=(.*)%3D%3D', 1), '') AS user_id,
    review ->> 'userNick' AS user_name,
    review ->> 'headPicUrl' AS user_uploaded_image,
    review ->> 'userStar' AS user_stars,
    review ->> 'repeatBusiness' AS repeat_buyer,
    review ->> 'feedbackDate' AS feedback_date,
    CASE
        WHEN regexp_full_match(feedback_date, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN try_cast(feedback_date AS TIMESTAMP)
    END AS review_date,
    counts[1] AS review_read_count,
    counts[2] AS review_comment_count,
    counts[3] AS like_count
FROM counted
