SELECT * FROM {{wire_events | lake_rows}}
