WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + substring(bits, start, 5)::BIT::INTEGER]
           FOR start IN range(1, 160, 5)
       ], '') AS payload_digest,
       if(row_number() OVER copies = 1, 'response', 'revisit') AS record_type,
       if(row_number() OVER copies > 1, first_value(page_id) OVER copies, NULL) AS refers_to
FROM payloads
WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
