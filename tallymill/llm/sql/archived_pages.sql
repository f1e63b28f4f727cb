WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS html, min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT
    page_id,
    strlen(html) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(('0x' || substr(sha1(html), n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) % 32 + 1]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(original = page_id, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
