SELECT a.*, city_name, area, product_name, seller_type
FROM user_actions AS a
LEFT JOIN city_info AS c ON c.city_id = a.city_id
LEFT JOIN product_info AS p ON p.product_id = a.click_product_id
