-- Rows, users, sessions and kinds of action per hour of the input's lake rows.
SELECT dt, hr, count(*) AS row_count,
       count(DISTINCT user_id) FILTER (user_id >= 0) AS user_count,
       count(DISTINCT nullif(session_id, '')) AS session_count,
       count(search_keyword) AS search_count,
       count(*) FILTER (click_product_id >= 0) AS click_count,
       count(order_product_ids) AS order_count, count(pay_product_ids) AS payment_count
FROM {{input}}
GROUP BY dt, hr
