-- The input with its two time fields and five integer fields also as lists.
SELECT *, [date, action_time] AS times,
       [user_id, page_id, click_category_id, click_product_id, city_id] AS numbers
FROM {{input}}
