WITH stopped AS (
    SELECT *, min(msg_offset) FILTER (status = 'malformed') OVER (PARTITION BY partition_id)
                  AS stop_offset
    FROM {{wire_decode}}
)
SELECT partition_id, stop_offset,
       count(*) FILTER (status = 'valid' AND (msg_offset < stop_offset) IS NOT FALSE)
           AS passed_count,
       count(*) FILTER (status = 'tombstone' AND (msg_offset < stop_offset) IS NOT FALSE)
           AS tombstone_count,
       count(*) FILTER (msg_offset >= stop_offset) AS blocked_count,
       count(*) FILTER (status = 'malformed') AS malformed_count
FROM stopped
GROUP BY ALL
