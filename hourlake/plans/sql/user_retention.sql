WITH active AS (
    SELECT day, min(day) OVER (PARTITION BY user_id) AS cohort
    FROM (SELECT DISTINCT user_id, epoch_ms(action_time_ms)::DATE AS day
          FROM user_actions
          WHERE user_id >= 0 AND action_time_ms >= epoch_ms(DATE '2024-02-26')
            AND action_time_ms < epoch_ms(DATE '2024-03-11'))
)
SELECT cohort::VARCHAR AS cohort_dt, (day - cohort)::INTEGER AS day_offset, count(*) AS user_count,
       count(*) / first(count(*)) OVER (PARTITION BY cohort ORDER BY day) AS retained_share
FROM active
GROUP BY cohort, day
