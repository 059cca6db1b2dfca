SELECT dt, hr, count(*) AS row_count, count(*) FILTER (late) AS late_count,
       count(DISTINCT sent_ms // 60000) FILTER (late) AS reopen_count,
       max(sent_ms - action_time) AS max_delay_ms
FROM (
    SELECT *, sent_ms >= (action_time::HUGEINT // 3600000 + 1) * 3600000 AS late
    FROM {{valid_messages | with_hour}}
    WHERE action_time >= 0
)
GROUP BY dt, hr
