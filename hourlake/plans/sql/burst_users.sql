WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY action_time_ms::HUGEINT
                             RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS in_minute
    FROM (SELECT DISTINCT user_id, action_time_ms FROM user_actions)
    WHERE user_id >= 0 AND action_time_ms >= 0
)
SELECT user_id, max(in_minute) AS peak_count,
       first(action_time_ms ORDER BY in_minute DESC, action_time_ms) AS peak_start_ms,
       count(*) AS moment_count
FROM counted
GROUP BY user_id
HAVING peak_count >= 30
