-- The misfit messages with their number fields converted leniently.
SELECT partition_id, msg_offset, misfits::INTEGER AS repaired_fields,
       coalesce(date, t[1]) AS date, coalesce(user_id, n[1]) AS user_id, session_id,
       coalesce(page_id, n[2]) AS page_id, coalesce(action_time, t[2]) AS action_time,
       search_keyword, coalesce(click_category_id, n[3]) AS click_category_id,
       coalesce(click_product_id, n[4]) AS click_product_id, order_category_ids, order_product_ids,
       pay_category_ids, pay_product_ids, coalesce(city_id, n[5]) AS city_id
FROM (
    SELECT *,
           list_transform([1, 2], lambda i:
               CASE WHEN regexp_full_match(times[i], '-?\d{1,18}') THEN try_cast(times[i] AS BIGINT)
                    WHEN sent[i] IS NOT NULL THEN coalesce(read_times[i].value, -9223372036855)
               END) AS t,
           list_transform([1, 2, 3, 4, 5], lambda i:
               if(sent[i + 2] IS NULL, NULL, coalesce(read_numbers[i].value, -1))) AS n
    FROM {{misfit_messages | read_values}}
)
