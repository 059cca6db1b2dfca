WITH cells AS (
    SELECT unnest(range(1, 8)) AS i, unnest(times || numbers) AS written,
           unnest(read_times || read_numbers) AS reading
    FROM {{raw_actions | without_markers | listed_values | read_values}}
)
SELECT ['date', 'action_time', 'user_id', 'page_id', 'click_category_id', 'click_product_id',
        'city_id'][i] AS field_name,
       count(cells.i) FILTER (written IS NULL) AS missing_count,
       count(written) FILTER (reading.value IS NULL) AS unreadable_count,
       count(reading.value) FILTER (reading.cut) AS truncated_count,
       count(reading.value) FILTER (NOT reading.cut) AS clean_count
FROM range(1, 8) AS fields(i) LEFT JOIN cells USING (i)
GROUP BY i
