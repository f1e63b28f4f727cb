-- The coverage entries for the crawled marketplace, each with the brand that holds it.
SELECT brand_id, brand_name, include_flag, entry.store_uid AS store_id, entry
FROM (SELECT *, unnest(coverage) AS entry FROM brands)
WHERE entry.platform = 'Tmall'
