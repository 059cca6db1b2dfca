WITH objects AS (SELECT * FROM {{message_fields}}),
numbers AS (
    SELECT sent_at, unnest(sent) AS member,
           unnest(['date', 'action_time', 'user_id', 'page_id', 'click_category_id',
                   'click_product_id', 'city_id']) AS field_name,
           unnest([date, action_time, user_id, page_id, click_category_id,
                   click_product_id, city_id]) AS fitting
    FROM objects
), faults AS (
    SELECT 'wrong_type' AS reason, field_name, sent_at
    FROM numbers
    WHERE member IS NOT NULL AND fitting IS NULL
    UNION ALL
    SELECT 'not_an_object', NULL, sent_at
    FROM topic_messages ANTI JOIN objects USING (partition_id, msg_offset)
    WHERE value IS NOT NULL
)
SELECT reason, field_name, count(*) AS message_count,
       epoch_ms(date_trunc('millisecond', min(sent_at))) AS first_sent_ms,
       epoch_ms(date_trunc('millisecond', max(sent_at))) AS last_sent_ms
FROM faults
GROUP BY ALL
