-- The 13 fields of each JSON object. `sent` holds its seven number fields as JSON, and `misfits`
-- counts those that are no integer in range.
WITH picked AS (
    SELECT partition_id, msg_offset, sent_at,
           list_transform(
               ['date', 'action_time', 'user_id', 'page_id', 'click_category_id',
                'click_product_id', 'city_id'],
               lambda name: nullif(members[list_position(names, name)]::VARCHAR, 'null')) AS sent,
           list_transform(
               ['session_id', 'search_keyword', 'order_category_ids', 'order_product_ids',
                'pay_category_ids', 'pay_product_ids'],
               lambda name: json_extract_string(members[list_position(names, name)], '$')) AS texts
    FROM {{json_objects}}
), fitted AS (
    SELECT *, list_transform(sent, lambda member, i:
                  CASE WHEN NOT regexp_full_match(member, '-?\d+') THEN NULL
                       WHEN i <= 2 THEN try_cast(member AS BIGINT)
                       ELSE try_cast(member AS INTEGER) END) AS n
    FROM picked
)
SELECT partition_id, msg_offset, sent_at, sent, list_count(sent) - list_count(n) AS misfits,
       n[1] AS date, n[3]::INTEGER AS user_id, texts[1] AS session_id, n[4]::INTEGER AS page_id,
       n[2] AS action_time, texts[2] AS search_keyword, n[5]::INTEGER AS click_category_id,
       n[6]::INTEGER AS click_product_id, texts[3] AS order_category_ids,
       texts[4] AS order_product_ids, texts[5] AS pay_category_ids, texts[6] AS pay_product_ids,
       n[7]::INTEGER AS city_id
FROM fitted
