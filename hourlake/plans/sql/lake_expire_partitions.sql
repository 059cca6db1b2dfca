SELECT dt, count(DISTINCT [hr]) AS partition_count, count(*) AS rows_before,
       if(dt < '2024-03-04', 0, count(*)) AS rows_after
FROM user_actions
GROUP BY dt
