SELECT
    *,
    lag(rank) OVER history - rank AS rank_change,
    (invoiced - lag(invoiced) OVER history) / nullif(lag(invoiced) OVER history, 0) AS growth
FROM (
    SELECT *, (dense_rank() OVER (PARTITION BY month ORDER BY invoiced DESC))::INTEGER AS rank
    FROM (
        SELECT
            owner_name AS owner, date_trunc('month', invoice_date)::DATE AS month,
            count(*) AS invoice_count, sum(grand_total) AS invoiced
        FROM invoices
        WHERE owner_name IS NOT NULL AND invoice_date IS NOT NULL AND grand_total IS NOT NULL
            AND custom_canceled_invoice IS NOT TRUE
        GROUP BY ALL
    )
)
WINDOW history AS (PARTITION BY owner ORDER BY month)
