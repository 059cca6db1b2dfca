WITH fields AS (
    SELECT epoch_ms(date_trunc('millisecond', sent_at)) AS sent_ms, field_name,
           members[list_position(names, field_name)] AS member
    FROM (SELECT *, unnest(list_distinct(names)) AS field_name FROM {{json_objects}})
)
SELECT field_name,
       CASE WHEN regexp_full_match(member, '-?\d+') THEN 'integer'
            WHEN json_type(member) = 'DOUBLE' THEN 'decimal'
            WHEN json_type(member) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(member), 'null')) END AS json_type,
       field_name IN (SELECT column_name FROM (DESCRIBE wire_events)) AS declared,
       count(*) AS message_count, min(sent_ms) AS first_sent_ms, max(sent_ms) AS last_sent_ms
FROM fields
GROUP BY 1, 2
