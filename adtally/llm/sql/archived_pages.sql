-- Each page's payload size and digest, and the page that it revisits.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex
    FROM pages
)
SELECT
    page_id,
    payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + i // 8 * 10, 10))::BIGINT >> (35 - i % 8 * 5)) & 31)
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = min(page_id) OVER same, 'response', 'revisit') AS record_type,
    nullif(min(page_id) OVER same, page_id) AS refers_to
FROM payloads
WINDOW same AS (PARTITION BY hex)
