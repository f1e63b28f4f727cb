WITH recorded AS (SELECT invoice_id AS id, count(*) AS n FROM invoice_lines GROUP BY ALL),
published AS (SELECT invoice_id AS id, count(*) AS n, sum(with_tax) AS total FROM ${sales_lines} GROUP BY ALL)
SELECT
    id AS invoice_id,
    coalesce(recorded.n, 0) AS lines,
    coalesce(published.n, 0) AS published_lines,
    total AS published_total,
    grand_total,
    CASE
        WHEN lines = 0 THEN 'no_lines'
        WHEN tax IS NULL OR header_discount IS NULL THEN 'bad_header'
        WHEN published_lines = 0 THEN 'dropped'
        WHEN total IS NULL OR grand_total IS NULL THEN 'unknown'
        WHEN round(abs(total - grand_total), 4) <= 0.01 THEN 'balanced'
        ELSE 'mismatch'
    END AS status
FROM ${invoice_discounts}
LEFT JOIN recorded USING (id)
LEFT JOIN published USING (id)
