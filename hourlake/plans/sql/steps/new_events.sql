-- The distinct events of the input that are nowhere in the lake.
WITH offered AS (SELECT DISTINCT * FROM {{input}})
SELECT *
FROM offered AS o
WHERE NOT EXISTS (
    FROM user_actions AS a
    WHERE (a.user_id, a.session_id, a.page_id, a.action_time_ms, a.search_keyword,
           a.click_category_id, a.click_product_id, a.order_category_ids, a.order_product_ids,
           a.pay_category_ids, a.pay_product_ids, a.city_id)
          IS NOT DISTINCT FROM
          (o.user_id, o.session_id, o.page_id, o.action_time_ms, o.search_keyword,
           o.click_category_id, o.click_product_id, o.order_category_ids, o.order_product_ids,
           o.pay_category_ids, o.pay_product_ids, o.city_id))
