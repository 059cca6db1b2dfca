WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
