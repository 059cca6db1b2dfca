WITH by_city AS (
    SELECT area, product_id, product_name, city_id, city_name, count(*) AS clicks
    FROM user_actions JOIN city_info USING (city_id)
    JOIN product_info ON product_id = click_product_id
    WHERE click_product_id >= 0
    GROUP BY ALL
)
SELECT area,
       (row_number() OVER (PARTITION BY area ORDER BY sum(clicks) DESC, product_id))::INTEGER
           AS place,
       product_id, product_name, sum(clicks)::BIGINT AS click_count,
       first(city_name ORDER BY clicks DESC, city_id) AS top_city_name,
       max(clicks) / sum(clicks) AS top_city_share
FROM by_city
GROUP BY area, product_id, product_name
QUALIFY place <= 3
