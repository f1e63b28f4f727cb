WITH pending AS ${pending_products},
fetched AS ${fetch_last_pages},
triaged AS ${triage_responses},
earlier AS (
    SELECT asked.product_id, response_id, outcome
    FROM review_responses asked JOIN triaged USING (response_id)
    WHERE archived AND asked.product_id IN (SELECT product_id FROM pending WHERE NOT needs_fetch)
),
filed AS (SELECT response_id FROM earlier UNION SELECT response_id FROM fetched),
archive AS (FROM review_responses SEMI JOIN filed USING (response_id)),
loaded AS (WITH review_responses AS (FROM archive) FROM ${pending_first_reviews}),
outcomes AS (
    SELECT product_id, coalesce(outcome, best, 'failed') AS outcome, coalesce(attempts, 0) AS attempts
    FROM pending
    LEFT JOIN fetched USING (product_id)
    LEFT JOIN (SELECT product_id, min(outcome) AS best FROM earlier GROUP BY ALL) USING (product_id)
)
SELECT
    product_id,
    CASE
        WHEN product_id IN (SELECT product_id FROM triaged SEMI JOIN filed USING (response_id)) THEN 'done'
        WHEN outcome = 'failed' THEN 'fail'
        ELSE 'in_progress'
    END AS review_crawled,
    outcome, attempts, review_id, review_date
FROM outcomes LEFT JOIN loaded USING (product_id)
