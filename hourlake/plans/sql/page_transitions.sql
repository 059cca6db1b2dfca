WITH views AS (
    SELECT page_id AS from_page, count(*) OVER (PARTITION BY page_id) AS page_views,
           lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time_ms, page_id) AS to_page
    FROM (SELECT DISTINCT session_id, action_time_ms, page_id FROM {{session_rows}})
    WHERE page_id >= 0
)
SELECT from_page, to_page, count(*) AS move_count, count(*) / page_views AS move_rate
FROM views
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page, page_views
