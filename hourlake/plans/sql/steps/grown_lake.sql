-- The lake once all typed actions have landed in it.
SELECT * FROM user_actions UNION ALL SELECT * FROM {{etl_events}}
