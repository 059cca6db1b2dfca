SELECT * FROM {{user_actions | traffic_by_hour}}
