-- The messages that are one standard JSON object, with its names and values from last to first.
-- DuckDB also accepts NaN, infinities and trailing commas, so those are ruled out here.
SELECT partition_id, msg_offset, sent_at,
       list_reverse(json_keys(object)) AS names, list_reverse(json_extract(object, '$.*')) AS members
FROM (
    SELECT *, CASE WHEN json_valid(value) AND regexp_matches(value, '^\s*\{') AND NOT regexp_matches(
                       regexp_replace(value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
                   THEN value END AS object
    FROM topic_messages
)
WHERE object IS NOT NULL
