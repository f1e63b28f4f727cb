SELECT DISTINCT response_id, r.product_id, run_date, fetched_at, page_num, payload
FROM review_responses r
JOIN ${triage_responses} USING (response_id)
WHERE archived
