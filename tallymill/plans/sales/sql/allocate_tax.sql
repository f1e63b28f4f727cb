SELECT DISTINCT
    * EXCLUDE (product_tax, total_after_discount),
    CASE
        WHEN invoice_tax = 0 THEN product_tax
        ELSE invoice_tax::DOUBLE * quantity / nullif(sum(quantity) OVER (PARTITION BY invoice_id), 0)
    END AS tax
FROM ${allocate_discount}
WHERE invoice_tax IS NOT NULL
