WITH orders AS MATERIALIZED (
    SELECT row_number() OVER () AS order_no, ids
    FROM (SELECT DISTINCT user_id, session_id, action_time_ms, order_product_ids,
                 order_product_list AS ids
          FROM {{user_actions | with_id_lists}})
    WHERE len(ids) > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders
    FROM (SELECT order_no, unnest(list_distinct(ids)) AS product FROM orders)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count,
       count(*) * (SELECT count(*) FROM orders) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.order_no = b.order_no AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 2
