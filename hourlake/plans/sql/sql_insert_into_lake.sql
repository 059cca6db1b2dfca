SELECT * FROM {{etl_events | lake_growth}}
