-- The landed rows that have a session and a usable time.
SELECT * FROM user_actions WHERE session_id <> '' AND action_time_ms >= 0
