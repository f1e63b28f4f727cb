WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, page_num ORDER BY response_id) AS attempt
    FROM (SELECT DISTINCT * FROM review_responses)
),
answers AS (
    SELECT DISTINCT ON (calls.product_id, page_num)
        calls.product_id, page_num, response_id, attempt, outcome, total_page
    FROM calls JOIN ${triage_responses} USING (response_id)
    WHERE http_status = 200 AND attempt <= 5
    ORDER BY attempt
),
crawled AS (
    SELECT
        p.product_id,
        coalesce(CASE WHEN opening.outcome = 'data' THEN closing.outcome ELSE opening.outcome END, 'failed') AS outcome,
        coalesce(closing.response_id, opening.response_id) AS last_response,
        coalesce(opening.attempt, 5)
            + CASE WHEN opening.total_page IS NULL THEN 0 ELSE coalesce(closing.attempt, 5) END AS attempts
    FROM ${pending_products} p
    LEFT JOIN answers opening ON opening.product_id = p.product_id AND opening.page_num IS NULL
    LEFT JOIN answers closing ON closing.product_id = p.product_id AND closing.page_num = opening.total_page
    WHERE needs_fetch
)
SELECT
    product_id, outcome,
    CASE WHEN outcome <> 'failed' THEN last_response END AS response_id,
    attempts::INTEGER AS attempts
FROM crawled
