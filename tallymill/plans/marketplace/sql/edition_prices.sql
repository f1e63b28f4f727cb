-- Product prices per edition. Means are cut off after five places, so that rounding to four is exact.
SELECT
    edition, product_id, extraction_date,
    round(((sum(price) * 100000)::HUGEINT // count(price))::DECIMAL(38, 0) * 0.00001, 4)::DECIMAL(18, 4) AS avg_price,
    round(
        ((sum(discounted_price) * 100000)::HUGEINT // count(discounted_price))::DECIMAL(38, 0) * 0.00001, 4
    )::DECIMAL(18, 4) AS avg_discounted_price,
    round(
        ((sum(promotion_price) * 100000)::HUGEINT // count(promotion_price))::DECIMAL(38, 0) * 0.00001, 4
    )::DECIMAL(18, 4) AS avg_promotion_price,
    round(((sum(paid) * 100000)::HUGEINT // count(paid))::DECIMAL(38, 0) * 0.00001, 4)::DECIMAL(18, 4)
        AS avg_adjusted_discounted_price,
    round(sum(paid * adjusted_ratio), 4)::DECIMAL(18, 4) AS weighted_adjusted_discounted_price
FROM (SELECT *, adjusted_discounted_price::DECIMAL(38, 4) AS paid FROM sku_stats)
GROUP BY ALL
