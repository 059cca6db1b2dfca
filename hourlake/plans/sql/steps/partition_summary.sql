-- Per hour of the input's lake rows: how many, how many distinct, and the first and last time.
SELECT dt, hr, count(*) AS row_count, count(DISTINCT stored) AS distinct_rows,
       min(action_time_ms) AS first_time_ms, max(action_time_ms) AS last_time_ms
FROM {{input}} AS stored
GROUP BY dt, hr
