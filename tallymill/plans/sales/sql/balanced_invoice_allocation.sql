SELECT
    invoice_id, product_id, quantity,
    coalesce(header_discount, 0) * weight AS discount_share,
    coalesce(i.tax, 0) * weight AS tax_share
FROM (
    SELECT
        *,
        CASE
            WHEN sum(coalesce(quantity, 0)) OVER invoice = 0 THEN 1 / count(*) OVER invoice
            ELSE coalesce(quantity, 0) / sum(quantity) OVER invoice
        END AS weight
    FROM invoice_lines
    WINDOW invoice AS (PARTITION BY invoice_id)
) l
JOIN ${invoice_discounts} i ON i.id = l.invoice_id
