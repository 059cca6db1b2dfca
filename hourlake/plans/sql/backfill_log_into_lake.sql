SELECT * FROM {{logged_actions | lake_rows | new_events | lake_growth}}
