-- Typed actions as lake rows.
SELECT * EXCLUDE (date) RENAME (action_time AS action_time_ms) FROM {{input | with_hour}}
