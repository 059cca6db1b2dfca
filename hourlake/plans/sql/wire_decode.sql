SELECT m.partition_id, m.msg_offset,
       CASE WHEN m.value IS NULL THEN 'tombstone'
            WHEN v.msg_offset IS NULL THEN 'malformed'
            ELSE 'valid' END AS status,
       v.* EXCLUDE (partition_id, msg_offset, sent_ms)
FROM topic_messages AS m LEFT JOIN {{valid_messages}} AS v
  ON m.partition_id = v.partition_id AND m.msg_offset = v.msg_offset
