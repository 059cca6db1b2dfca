SELECT session_id,
       first(user_id ORDER BY action_time_ms, user_id) FILTER (user_id >= 0) AS user_id,
       min(action_time_ms) AS start_ms, max(action_time_ms) AS end_ms, count(*) AS row_count,
       first(page_id ORDER BY action_time_ms, page_id) FILTER (page_id >= 0) AS entry_page,
       last(page_id ORDER BY action_time_ms, page_id) FILTER (page_id >= 0) AS exit_page,
       count(search_keyword) AS search_count,
       count(*) FILTER (click_product_id >= 0) AS click_count,
       count(order_product_ids) AS order_count, count(pay_product_ids) AS payment_count
FROM {{session_rows}}
GROUP BY session_id
