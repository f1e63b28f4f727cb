-- Without last_run, which is the time of the run.
SELECT
    owner, invoice_date, product_category, product, product_price, quantity, discount, without_tax, with_tax,
    grand_total, custom_canceled_invoice
FROM ${sales_lines}
