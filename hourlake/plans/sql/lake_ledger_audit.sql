WITH sides AS (
    SELECT dt, hr, row_count AS committed, 0 AS stored, false AS marked FROM lake_commits
    UNION ALL SELECT dt, hr, 0, 1, false FROM user_actions
    UNION ALL SELECT dt, hr, 0, 0, true FROM lake_markers
)
SELECT dt, hr, sum(committed)::BIGINT AS committed_rows, sum(stored)::BIGINT AS stored_rows,
       bool_or(marked) AS has_marker,
       committed_rows = stored_rows AND (has_marker OR stored_rows = 0) AS sound
FROM sides
GROUP BY dt, hr
