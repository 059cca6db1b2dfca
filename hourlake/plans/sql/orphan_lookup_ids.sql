WITH actions AS (SELECT * FROM {{user_actions | with_id_lists}}),
used AS (
    SELECT 'city_id' AS column_name, city_id::BIGINT AS orphan_id, user_id FROM actions
    UNION ALL SELECT 'click_product_id', click_product_id, user_id FROM actions
    UNION ALL SELECT 'order_product_ids', unnest(list_distinct(order_product_list)), user_id
              FROM actions
    UNION ALL SELECT 'pay_product_ids', unnest(list_distinct(pay_product_list)), user_id
              FROM actions
)
SELECT column_name, orphan_id, count(*) AS row_count,
       count(DISTINCT user_id) FILTER (user_id >= 0) AS user_count
FROM used
WHERE orphan_id >= 0 AND if(column_name = 'city_id',
                            orphan_id NOT IN (SELECT city_id FROM city_info),
                            orphan_id NOT IN (SELECT product_id FROM product_info))
GROUP BY ALL
