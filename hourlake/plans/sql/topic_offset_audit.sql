WITH compared AS (
    SELECT *, msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset)
                  AS step,
           row_number() OVER (PARTITION BY value ORDER BY sent_at, partition_id, msg_offset) AS send
    FROM topic_messages
)
SELECT partition_id, count(*) AS message_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS gap_count, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) - count(value) AS tombstone_count, count(value) FILTER (send > 1) AS resent_count
FROM compared
GROUP BY partition_id
