SELECT dt, hr, row_count, user_count, session_count
FROM {{grown_lake | traffic_by_hour}} AS hours SEMI JOIN {{etl_events}} AS added
  ON hours.dt IS NOT DISTINCT FROM added.dt AND hours.hr IS NOT DISTINCT FROM added.hr
