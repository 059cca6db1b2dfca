-- Records of text converted to their message types.
SELECT * EXCLUDE (times, numbers, read_times, read_numbers) REPLACE (
           coalesce(read_times[1].value, -9223372036855) AS date,
           coalesce(read_times[2].value, -9223372036855) AS action_time,
           coalesce(read_numbers[1].value, -1) AS user_id,
           coalesce(read_numbers[2].value, -1) AS page_id,
           coalesce(read_numbers[3].value, -1) AS click_category_id,
           coalesce(read_numbers[4].value, -1) AS click_product_id,
           coalesce(read_numbers[5].value, -1) AS city_id)
FROM {{input | listed_values | read_values}}
