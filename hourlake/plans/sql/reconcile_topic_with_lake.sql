WITH sent AS (SELECT * EXCLUDE (dt, hr) FROM {{stream_topic_to_lake}}),
landed AS (SELECT * EXCLUDE (dt, hr) FROM user_actions),
sides AS (
    SELECT action_time_ms, 'both' AS side FROM (FROM sent INTERSECT ALL FROM landed)
    UNION ALL SELECT action_time_ms, 'topic' FROM (FROM sent EXCEPT ALL FROM landed)
    UNION ALL SELECT action_time_ms, 'lake' FROM (FROM landed EXCEPT ALL FROM sent)
)
SELECT strftime(epoch_ms(action_time_ms), '%Y-%m-%d') AS dt,
       strftime(epoch_ms(action_time_ms), '%H') AS hr,
       count(*) FILTER (side = 'both') AS matched_count,
       count(*) FILTER (side = 'topic') AS topic_only_count,
       count(*) FILTER (side = 'lake') AS lake_only_count
FROM sides
WHERE action_time_ms >= epoch_ms(TIMESTAMP '2024-03-10 12:00:00')
  AND action_time_ms < epoch_ms(TIMESTAMP '2024-03-11 00:00:00')
GROUP BY ALL
