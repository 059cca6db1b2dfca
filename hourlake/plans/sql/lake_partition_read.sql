SELECT *
FROM user_actions
WHERE (dt > '2024-03-04' OR dt = '2024-03-04' AND hr >= '22')
  AND (dt < '2024-03-06' OR dt = '2024-03-06' AND hr <= '09')
  AND hr IS NOT NULL
