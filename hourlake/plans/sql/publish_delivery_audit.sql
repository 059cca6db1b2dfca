WITH lines AS (
    SELECT file_name, count(*) AS line_count,
           count(*) FILTER (outcome = 'blank') AS skipped_count,
           count(*) FILTER (outcome = 'rejected') AS failed_count
    FROM {{scanned_lines}}
    GROUP BY file_name
)
SELECT file_name, line_count, skipped_count, failed_count,
       count(line_no) AS sent_count,
       count(*) FILTER (action_time = -9223372036855) AS bad_time_count,
       count(*) FILTER (user_id = -1) AS no_user_count,
       min(nullif(action_time, -9223372036855)) AS first_time_ms,
       max(nullif(action_time, -9223372036855)) AS last_time_ms
FROM lines LEFT JOIN {{log_scan_fields | typed_actions}} USING (file_name)
GROUP BY ALL
