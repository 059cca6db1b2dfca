WITH used AS (
    SELECT partition_id,
           max(action_time) OVER (PARTITION BY partition_id ORDER BY msg_offset) - action_time
               AS disorder
    FROM {{valid_messages}}
    WHERE action_time BETWEEN 0 AND sent_ms
)
SELECT partition_id, limit_seconds, count(*) AS message_count,
       count(*) FILTER (disorder > limit_seconds * 1000) AS lost_count
FROM (SELECT *, unnest([0, 60, 600, 3600, 86400]) AS limit_seconds FROM used)
GROUP BY ALL
