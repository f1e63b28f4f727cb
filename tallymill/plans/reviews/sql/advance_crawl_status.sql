WITH triaged AS (SELECT * FROM ${triage_responses} SEMI JOIN ${pending_products} USING (product_id))
SELECT
    product_id,
    review_crawled AS old_state,
    CASE
        WHEN product_id IN (SELECT product_id FROM triaged WHERE archived) THEN 'done'
        WHEN product_id IN (SELECT product_id FROM triaged WHERE outcome = 'failed') THEN 'fail'
        ELSE review_crawled
    END AS review_crawled
FROM products
