SELECT from_dt, from_hr, dt, hr, count(*) AS row_count
FROM {{stored_times | with_hour}}
WHERE from_dt IS DISTINCT FROM dt OR from_hr IS DISTINCT FROM hr
GROUP BY ALL
