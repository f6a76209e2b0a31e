WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           row_number() OVER copies > 1 AS is_revisit,
           if(is_revisit, min(page_id) OVER copies, NULL) AS refers_to
    FROM pages WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id,
       payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, i, 5))::INTEGER] FOR i IN range(1, 161, 5)], ''
       ) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       refers_to
FROM payloads
