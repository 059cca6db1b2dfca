SELECT * FROM {{stream_topic_to_lake | new_events}}
