SELECT
    response_id,
    coalesce(json_extract_string(page, '/rateList/0/auctionNumId'), product_id) AS product_id,
    outcome,
    coalesce(json_array_length(page, '/rateList'), 0)::INTEGER AS review_count,
    CASE WHEN regexp_full_match(pages, '[+-]?[0-9]+') THEN try_cast(pages AS INTEGER) END AS total_page,
    outcome = 'empty' OR (outcome = 'data' AND page_num IS NOT NULL) AS archived
FROM (SELECT *, json_extract_string(page, '/totalPage') AS pages FROM ${parsed_responses})
