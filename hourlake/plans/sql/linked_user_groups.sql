WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, nullif(session_id, '') AS session_id FROM user_actions WHERE user_id >= 0
), links AS (
    SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM members AS a JOIN members AS b USING (session_id)
), reach AS (
    SELECT user_id, user_id AS other FROM members
    UNION
    SELECT user_id, b FROM reach JOIN links ON other = a
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
