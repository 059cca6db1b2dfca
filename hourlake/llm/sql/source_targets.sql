WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized
    GROUP BY source
), rates AS (
    -- Words per unit of weight if all scarcer sources stand at their limit. The highest rate holds.
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER scarcer - source_size))
           / (sum(weight) OVER () - (sum(weight) OVER scarcer - weight)) AS rate
    FROM sources
    WINDOW scarcer AS (ORDER BY source_size / weight ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(rate) FROM rates))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
