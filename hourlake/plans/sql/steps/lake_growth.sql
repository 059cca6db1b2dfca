-- How each hour of the lake grows when the input's rows are added.
SELECT dt, hr, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added,
       count(*) AS rows_after
FROM (SELECT dt, hr, false AS added FROM user_actions UNION ALL SELECT dt, hr, true FROM {{input}})
GROUP BY dt, hr
