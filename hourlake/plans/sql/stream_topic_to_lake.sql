SELECT * EXCLUDE (partition_id, msg_offset, sent_ms) FROM {{valid_messages | lake_rows}}
