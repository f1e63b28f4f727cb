WITH RECURSIVE offers AS (
    SELECT product_id, sku_id, min(extraction_date) AS first_seen FROM sku_stats WHERE edition = 'live' GROUP BY ALL
),
links AS (SELECT DISTINCT a.product_id AS one, b.product_id AS other FROM offers a JOIN offers b USING (sku_id)),
reached(product_id, partner) AS (
    SELECT one, other FROM links
    UNION
    SELECT product_id, other FROM reached JOIN links ON one = partner
)
SELECT
    reached.product_id, min(partner) AS group_id,
    count(DISTINCT partner) AS group_size, min(first_seen) AS group_first_seen
FROM reached
JOIN offers ON offers.product_id = partner
GROUP BY reached.product_id
