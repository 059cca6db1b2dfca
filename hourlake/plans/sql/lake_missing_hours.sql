WITH missing AS (
    SELECT hour, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run
    FROM range(TIMESTAMP '2024-02-26', TIMESTAMP '2024-03-11', INTERVAL 1 HOUR) AS period(hour)
    ANTI JOIN user_actions ON dt = strftime(hour, '%Y-%m-%d') AND hr = strftime(hour, '%H')
)
SELECT strftime(min(hour), '%Y-%m-%d') AS first_dt, strftime(min(hour), '%H') AS first_hr,
       strftime(max(hour), '%Y-%m-%d') AS last_dt, strftime(max(hour), '%H') AS last_hr,
       count(*)::INTEGER AS hour_count
FROM missing
GROUP BY run
