-- DuckDB lower-cases letter by letter, so the dotted capital I and the final sigma are done first.
WITH searches AS (
    SELECT strftime(epoch_ms(action_time_ms), '%Y-%m-%d') AS dt, user_id,
           lower(regexp_replace(
               replace(trim(regexp_replace(search_keyword, '[\s\v]+', ' ', 'g'), ' '),
                       'İ', 'i' || chr(775)),
               '([\p{Lu}\p{Ll}])Σ($|[^\p{Lu}\p{Ll}])', '\1ς\2', 'g')) AS keyword
    FROM user_actions
    WHERE action_time_ms >= 0
)
SELECT dt, (row_number() OVER (PARTITION BY dt ORDER BY count(*) DESC, keyword))::INTEGER AS place,
       keyword, count(*) AS search_count,
       count(DISTINCT user_id) FILTER (user_id >= 0) AS user_count
FROM searches
WHERE keyword <> ''
GROUP BY dt, keyword
QUALIFY place <= 20
