SELECT if(action_time_ms >= 0, action_time_ms // 86400000 * 86400000, action_time_ms) AS date,
       * EXCLUDE (dt, hr) RENAME (action_time_ms AS action_time)
FROM user_actions
