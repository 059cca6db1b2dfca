SELECT strftime(wall_clock, '%Y-%m-%d') AS dt, strftime(wall_clock, '%H') AS hr,
       count(*) AS row_count,
       min(action_time_ms) AS first_time_ms, max(action_time_ms) AS last_time_ms
FROM (
    SELECT action_time_ms,
           epoch_ms(if(action_time_ms BETWEEN 0 AND 253402300799999, action_time_ms, NULL))
               AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS wall_clock
    FROM user_actions
)
GROUP BY ALL
