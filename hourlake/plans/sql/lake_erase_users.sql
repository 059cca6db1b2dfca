WITH flagged AS (
    SELECT *, coalesce(user_id IN (SELECT user_id FROM {{burst_users}}), false) AS of_account
    FROM user_actions
)
SELECT dt, hr, count(*) AS rows_before,
       count(*) FILTER (of_account) AS account_rows,
       count(*) FILTER (coalesce(user_id, -1) < 0 AND session_id IN (
           SELECT session_id FROM flagged WHERE of_account AND session_id <> ''
       )) AS anonymous_rows,
       rows_before - account_rows - anonymous_rows AS rows_after
FROM flagged
GROUP BY dt, hr
