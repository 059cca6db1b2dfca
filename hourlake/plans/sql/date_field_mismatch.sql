SELECT dt,
       CASE WHEN (date >= 0) IS NOT TRUE AND (action_time >= 0) IS NOT TRUE THEN 'both_bad'
            WHEN (action_time >= 0) IS NOT TRUE THEN 'bad_time'
            WHEN (date >= 0) IS NOT TRUE THEN 'bad_date'
            WHEN date // 86400000 < action_time // 86400000 THEN 'date_earlier'
            WHEN date // 86400000 > action_time // 86400000 THEN 'date_later'
            ELSE 'same_day' END AS verdict,
       count(*) AS row_count
FROM {{wire_events | with_hour}}
GROUP BY ALL
