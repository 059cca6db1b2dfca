WITH cells AS (
    SELECT *, column_name IN ('session_id', 'search_keyword') OR column_name LIKE '%ids' AS is_text
    FROM (SELECT COLUMNS(* EXCLUDE (hr))::VARCHAR FROM user_actions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (dt))))
)
SELECT dt, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(*) FILTER (cell = CASE WHEN is_text THEN ''
                                    WHEN column_name = 'action_time_ms' THEN '-9223372036855'
                                    ELSE '-1' END) AS sentinel_count,
       count(DISTINCT cell) AS distinct_count,
       (max(length(cell)) FILTER (is_text))::INTEGER AS max_length
FROM cells
GROUP BY dt, column_name
