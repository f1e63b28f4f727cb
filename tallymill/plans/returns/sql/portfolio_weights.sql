-- For positive amounts. The weight is rounded half to even in whole hundredths of a percent.
SELECT
    portfolio_id, asset, amount::BIGINT AS amount,
    (
        (hundredths + (2 * left_over > total OR (2 * left_over = total AND hundredths % 2 = 1))::INTEGER)::BIGINT * 0.01
    )::DECIMAL(5, 2) AS weight_pct
FROM (
    SELECT
        *,
        sum(amount) OVER (PARTITION BY portfolio_id) AS total,
        10000 * amount // total AS hundredths,
        10000 * amount % total AS left_over
    FROM (SELECT portfolio_id, asset, sum(amount) AS amount FROM holdings GROUP BY ALL)
)
