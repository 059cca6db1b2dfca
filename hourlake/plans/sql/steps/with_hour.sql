-- The input with the UTC date and hour of its action_time, cut toward zero to whole seconds.
SELECT * EXCLUDE (moment), strftime(moment, '%Y-%m-%d') AS dt, strftime(moment, '%H') AS hr
FROM (
    SELECT *, epoch_ms(if(action_time BETWEEN -62135596800000 AND 253402300799999,
                          action_time // 1000 * 1000, NULL)) AS moment
    FROM {{input}}
)
