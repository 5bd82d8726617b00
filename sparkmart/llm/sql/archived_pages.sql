WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_by
    FROM pages
)
SELECT page_id,
       payload_bytes,
       -- Five hexadecimal digits are four base32 digits.
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, i // 4 * 5 + 1, 5))::INTEGER >> (15 - i % 4 * 5)) & 31)]
           FOR i IN range(32)], '') AS payload_digest,
       if(page_id = stored_by, 'response', 'revisit') AS record_type,
       nullif(stored_by, page_id) AS refers_to
FROM payloads
