-- Each distinct response with its outcome and, where it holds data, its body as JSON.
WITH bodies AS (
    SELECT DISTINCT
        *,
        CASE WHEN http_status = 200 AND json_valid(payload) THEN
            CASE
                WHEN json_type(payload, '/showapi_res_body/ret_body') = 'VARCHAR'
                THEN json_extract_string(payload, '/showapi_res_body/ret_body')
            END
        END AS body
    FROM review_responses
),
documents AS (
    SELECT
        *,
        CASE
            WHEN json_valid(body) THEN body
            WHEN json_valid(replace(body, '\', '')) THEN replace(body, '\', '')
        END AS document
    FROM bodies
)
SELECT
    * EXCLUDE (body, document),
    CASE
        WHEN body IS NULL THEN 'failed'
        WHEN NOT contains(body, 'rateList') THEN 'empty'
        WHEN json_type(document, '/rateList') IS DISTINCT FROM 'ARRAY' THEN 'failed'
        WHEN json_array_length(document, '/rateList') = 0 THEN 'empty'
        WHEN list_distinct(json_type(document, '$.rateList[*]')) = ['OBJECT'] THEN 'data'
        ELSE 'failed'
    END AS outcome,
    CASE WHEN outcome = 'data' THEN document END AS page
FROM documents
