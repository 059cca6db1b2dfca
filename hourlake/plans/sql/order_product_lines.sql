WITH actions AS (SELECT * FROM {{user_actions | with_id_lists}}),
lines AS (
    SELECT *, unnest(list_distinct(ids)) AS product_id
    FROM (SELECT *, 'order' AS stage, order_product_list AS ids FROM actions
          UNION ALL SELECT *, 'pay', pay_product_list FROM actions)
)
SELECT user_id, session_id, action_time_ms, stage, product_id,
       len(list_filter(ids, lambda id: id = product_id))::INTEGER AS mention_count,
       seller_type, dt, hr
FROM lines LEFT JOIN product_info USING (product_id)
