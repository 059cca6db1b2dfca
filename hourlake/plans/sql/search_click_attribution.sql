WITH actions AS (SELECT * FROM {{session_rows}}),
searches AS (
    SELECT session_id, action_time_ms AS search_time_ms, max(search_keyword) AS search_keyword
    FROM actions
    WHERE search_keyword IS NOT NULL
    GROUP BY ALL
)
SELECT a.session_id, action_time_ms, click_product_id, s.search_keyword, search_time_ms
FROM actions AS a ASOF LEFT JOIN searches AS s
  ON a.session_id = s.session_id AND action_time_ms >= search_time_ms
WHERE click_product_id >= 0
