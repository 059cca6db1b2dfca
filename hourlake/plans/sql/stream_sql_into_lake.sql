SELECT * FROM {{stream_topic_to_lake | partition_summary}}
