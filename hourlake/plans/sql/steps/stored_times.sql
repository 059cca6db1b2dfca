-- The time and the stored keys of each landed row.
SELECT dt AS from_dt, hr AS from_hr, action_time_ms AS action_time FROM user_actions
