WITH actions AS (SELECT *, action_time_ms AS t FROM {{session_rows}}),
started AS (SELECT session_id, min(t) AS start_ms FROM actions GROUP BY 1),
searched AS (SELECT session_id, min(t) AS s FROM actions WHERE search_keyword IS NOT NULL GROUP BY 1),
clicked AS (SELECT session_id, min(t) AS c FROM actions JOIN searched USING (session_id)
            WHERE click_product_id >= 0 AND t >= s GROUP BY 1),
ordered AS (SELECT session_id, min(t) AS o FROM actions JOIN clicked USING (session_id)
            WHERE order_product_ids IS NOT NULL AND t >= c GROUP BY 1),
paid AS (SELECT session_id, min(t) AS p FROM actions JOIN ordered USING (session_id)
         WHERE pay_product_ids IS NOT NULL AND t >= o GROUP BY 1)
SELECT strftime(epoch_ms(start_ms), '%Y-%m-%d') AS dt, count(*) AS session_count,
       count(s) AS searched, count(c) AS clicked, count(o) AS ordered, count(p) AS paid
FROM started
LEFT JOIN searched USING (session_id) LEFT JOIN clicked USING (session_id)
LEFT JOIN ordered USING (session_id) LEFT JOIN paid USING (session_id)
GROUP BY 1
