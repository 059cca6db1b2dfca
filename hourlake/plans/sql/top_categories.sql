WITH actions AS (SELECT * FROM {{user_actions | with_id_lists}}),
uses AS (
    SELECT 'click' AS kind, click_category_id::BIGINT AS category_id FROM actions
    WHERE click_category_id >= 0
    UNION ALL SELECT 'order', unnest(list_distinct(order_category_list)) FROM actions
    UNION ALL SELECT 'pay', unnest(list_distinct(pay_category_list)) FROM actions
), counts AS (
    SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
           count(*) FILTER (kind = 'order') AS order_count,
           count(*) FILTER (kind = 'pay') AS payment_count
    FROM uses
    GROUP BY category_id
)
SELECT (row_number() OVER (
           ORDER BY click_count DESC, order_count DESC, payment_count DESC, category_id
       ))::INTEGER AS place, *
FROM counts
QUALIFY place <= 10
