-- The invoices with their discount text read as a number.
SELECT
    *,
    CASE
        WHEN regexp_full_match(trim(discount, ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(discount, ' ')::DOUBLE
    END AS header_discount
FROM invoices
