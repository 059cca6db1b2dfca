SELECT *, count(*) AS copy_count FROM user_actions GROUP BY ALL
