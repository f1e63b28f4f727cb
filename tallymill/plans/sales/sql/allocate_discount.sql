WITH lines AS (
    SELECT
        *,
        sum(quantity) FILTER (discount = 0) OVER (PARTITION BY invoice_id) AS basis,
        bool_or(discount = 0) OVER (PARTITION BY invoice_id) AS has_basis
    FROM invoice_lines
)
SELECT DISTINCT
    l.invoice_id,
    i.invoice_date::DATE AS invoice_date,
    i.owner_name AS owner,
    i.grand_total,
    i.tax AS invoice_tax,
    coalesce(i.custom_canceled_invoice, false) AS custom_canceled_invoice,
    l.product.product_name AS product,
    l.product.product_category AS product_category,
    l.list_price AS product_price,
    l.quantity,
    l.tax AS product_tax,
    l.total_after_discount,
    CASE WHEN header_discount = 0 THEN l.discount ELSE header_discount * l.quantity / nullif(basis, 0) END AS discount
FROM lines l
JOIN ${invoice_discounts} i ON i.id = l.invoice_id
WHERE l.product IS NOT NULL AND (header_discount = 0 OR (header_discount <> 0 AND has_basis))
